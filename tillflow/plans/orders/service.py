"""Order service: consume the user and purchase topics to produce orders, audit logs and averages.

A single stream reads and decodes both topics once. Its branches therefore share one checkpoint,
and after a failure they all resume from the same offsets.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.messages import decode, encode
from tillflow.operators.pairing import arrivals
from tillflow.operators.spend import latest_averages, with_amount
from tillflow.plans.ingest.topics import BAD_MESSAGE_SCHEMA, bad_messages
from tillflow.records import ORDER, PURCHASE, USER
from tillflow.sinks.audit import AuditLog
from tillflow.sinks.base import Sink
from tillflow.sinks.keyed import KeyedTable
from tillflow.sinks.rejects import filter_accepted
from tillflow.sources.tables import SCHEMAS, read_table, stream_archived_topics
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.backlog import BY_TOPIC_OFFSET
from tillflow.streaming.buyers import BlockAverages
from tillflow.streaming.job import Batch, Job, Step
from tillflow.streaming.pairing import AllPairsJoin, FirstPairJoin
from tillflow.streaming.timing import TIMING_SCHEMA, StageTimer
from tillflow.threads import run_concurrently

SAVE_INTERVAL = timedelta(seconds=6)
BAD_PRICE = "bad_price"

PAIRING_STRATEGIES: dict[str, Callable[[Job], AllPairsJoin | FirstPairJoin]] = {
    "every": AllPairsJoin,
    "first": FirstPairJoin,
}


class DecodedBatch(NamedTuple):
    """A batch's well-formed messages, pruned to the required columns, and its total row count."""

    users: DataFrame
    purchases: DataFrame
    messages: int


def _decode(batch: Batch, rejects: Sink, needs_prices: bool) -> DecodedBatch:
    """Decode both topics and route invalid messages to `rejects` before any branch writes.

    If `needs_prices` is set, purchases with unparseable prices go to `rejects` but still ship.
    """
    users, purchases = (
        decode(batch.rows.filter(F.col("topic") == layout.topic), layout)
        for layout in (USER, PURCHASE)
    )
    purchases = with_amount(purchases)
    if needs_prices:
        bad_price = F.when(F.isnull("amount"), BAD_PRICE)
        purchases = purchases.withColumn("reason", F.coalesce("reason", bad_price))
    bad_payload = F.when(F.isnotnull("reason"), F.col("payload")).alias("payload")
    envelope = ["seq", "topic", "arrived_at", bad_payload, "reason"]
    users = batch.cache(users.select(*envelope, "id", "address"))
    purchases = batch.cache(purchases.select(*envelope, "uid", "product", "amount"))
    message_count = users.select("seq").union(purchases.select("seq")).count()
    batch.emit(bad_messages([users, purchases]), rejects)
    is_well_formed = F.isnull("reason") | (F.col("reason") == BAD_PRICE)
    return DecodedBatch(
        filter_accepted(users), purchases.filter(is_well_formed), message_count
    )


class OrderBranch:
    """Joins users with purchases, publishes the orders and writes an audit record for each.

    The `every` strategy ships every purchase. `first` re-emits an account's first purchase on each
    of its events, and exists to reproduce orders that were sent under that strategy.
    """

    def __init__(self, job: Job, topic: Sink, audit_log: Sink, pairing: str = "every"):
        job.pin(pairing=pairing)
        self.pairing = PAIRING_STRATEGIES[pairing](job)
        self.orders = job.table(
            "orders", f"{self.pairing.columns}, created_at timestamp"
        )
        self._topic = topic
        self._audit_log = audit_log

    def process(self, batch: Batch, decoded: DecodedBatch, timer: StageTimer) -> None:
        # Write orders first so that topic and audit log timestamps match, even on replay.
        with timer.stage("pair") as stage:
            joined = self.pairing.advance(
                batch, arrivals(decoded.users, decoded.purchases)
            )
            batch.emit(
                joined.withColumn("created_at", F.current_timestamp()), self.orders
            )
            orders = self.orders.read_write(batch.id)
            stage.records = order_count = orders.count()

        def write_to_sink(stage_name: str, df: DataFrame, sink: Sink) -> None:
            with timer.stage(stage_name) as write_stage:
                batch.emit(df, sink)
                write_stage.records = order_count

        publish = partial(write_to_sink, "publish", encode(orders, ORDER), self._topic)
        audit = partial(write_to_sink, "audit", orders, self._audit_log)
        run_concurrently(orders.sparkSession, [publish, audit])


class AverageBranch:
    """Upserts the mean price of each buyer's latest complete block into a table keyed by `uid`."""

    def __init__(self, job: Job, averages: Sink):
        self._averages = averages
        self._blocks = BlockAverages(job)

    def process(self, batch: Batch, decoded: DecodedBatch, timer: StageTimer) -> None:
        with timer.stage("average") as stage:
            priced_purchases = decoded.purchases.filter(F.isnotnull("amount"))
            updates = batch.cache(
                latest_averages(self._blocks.advance(batch, priced_purchases))
            )
            batch.emit(updates, self._averages)
            stage.records = updates.count()


def serve(
    job: Job,
    messages: DataFrame,
    orders: OrderBranch | None = None,
    averages: AverageBranch | None = None,
    on_batch_complete: Step | None = None,
) -> None:
    """Decode a stream of user and purchase messages, and run the given branches on each batch.

    A backlog is split into batches according to the job's `batch_rows`. `on_batch_complete` is
    called for each non-empty batch after all branches have processed it.
    """
    job = replace(job, interval=job.interval or SAVE_INTERVAL)
    rejects = job.rejects("bad_messages", BAD_MESSAGE_SCHEMA)
    timings = job.table("stage_times", TIMING_SCHEMA)
    branches = [branch for branch in (orders, averages) if branch]

    def process_batch(batch: Batch) -> None:
        timer = StageTimer(batch)
        with timer.stage("decode") as stage:
            decoded = _decode(batch, rejects, needs_prices=averages is not None)
            stage.records = decoded.messages
        run_concurrently(
            job.spark,
            [partial(branch.process, batch, decoded, timer) for branch in branches],
        )
        timer.save(timings)
        if on_batch_complete and decoded.messages:
            on_batch_complete(batch)

    if orders and orders.pairing.holds_rows_back:
        job.run_to_end(messages, process_batch, order=BY_TOPIC_OFFSET)
    else:
        job.run(messages, process_batch, BY_TOPIC_OFFSET)


def open_averages_table(job: Job) -> KeyedTable:
    """Open the job's default averages table, used when no database is configured."""
    return job.keyed_table("averages", SCHEMAS["averages"], ["uid"])


def create_folder_order_branch(job: Job, pairing: str) -> OrderBranch:
    """Create an order branch that writes its topic and audit log to the job's folder."""
    topic = FolderTopic(job.spark, job.output_path("topics"), ORDER.topic)
    return OrderBranch(
        job, topic, AuditLog(job.spark, job.output_path("audit")), pairing
    )


def _copy_averages_table(job: Job, data_dir: str) -> KeyedTable:
    table = open_averages_table(job)
    table.seed(read_table(job.spark, data_dir, "averages"))
    return table


def _stream_input_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_archived_topics(spark, data_dir, USER.topic, PURCHASE.topic)


def order_service(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Run the full service over the archived topics, and return its orders."""
    job = job or Job.one_off(spark)
    branch = create_folder_order_branch(job, "every")
    averages = AverageBranch(job, _copy_averages_table(job, data_dir))
    serve(job, _stream_input_topics(spark, data_dir), branch, averages)
    return branch.orders.read().drop("created_at")


def order_service_first_pair(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Run the order branch with the strategy that re-emits an account's first user and purchase."""
    job = job or Job.one_off(spark)
    branch = create_folder_order_branch(job, "first")
    serve(job, _stream_input_topics(spark, data_dir), branch)
    return branch.orders.read().drop("created_at")


def order_service_averages(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Run the average branch, upserting into a copy of the stored averages, and return the copy."""
    job = job or Job.one_off(spark)
    table = _copy_averages_table(job, data_dir)
    messages = stream_archived_topics(spark, data_dir, PURCHASE.topic)
    serve(job, messages, averages=AverageBranch(job, table))
    return table.read()


def stage_processing_times(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Run the full service, and return the duration of each stage per batch.

    The two branches run concurrently, as do publishing and auditing, so their durations overlap.
    """
    job = job or Job.one_off(spark)
    order_service(spark, data_dir, job)
    per_record = F.try_divide(F.col("millis") * 1_000, "records").alias(
        "micros_per_record"
    )
    return job.table("stage_times", TIMING_SCHEMA).read().select("*", per_record)
