"""Ship each purchase once, compare join timeouts and flag purchases for review."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.operators.pairing import ARRIVAL_ORDER, arrivals
from tillflow.operators.skew import lookup_join, semi_join
from tillflow.operators.users import get_latest_records
from tillflow.operators.waiting import count_outcomes_by_timeout
from tillflow.sources.tables import read_table, stream_table
from tillflow.streaming.backlog import FeedOrder
from tillflow.streaming.job import Batch, Job
from tillflow.streaming.pairing import BufferedAddressJoin, IntervalJoin

USER_WAIT_TIMEOUT = timedelta(hours=1)
CANDIDATE_TIMEOUT_SECONDS = (0, 60, 600, 3_600, 21_600, 86_400, 604_800)
REVIEW_HORIZON = timedelta(hours=24)

_MERGED_ORDER = FeedOrder(ARRIVAL_ORDER)


def _stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    users = stream_table(spark, data_dir, "users")
    return arrivals(users, stream_table(spark, data_dir, "purchases"))


def orders_from_user_table(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Create orders by joining streamed purchases to each account's latest stored address.

    The user table is read once at job start. Unmatched purchases are written to a separate table.
    """
    job = job or Job.one_off(spark)
    orders = job.table(
        "orders", "purchase_seq bigint, uid bigint, address string, product string"
    )
    unmatched = job.table(
        "without_user", "purchase_seq bigint, uid bigint, product string"
    )
    latest_users = get_latest_records(
        read_table(spark, data_dir, "users").select("id", "seq", "address")
    )
    addresses = storage.materialize(
        latest_users.withColumnsRenamed({"id": "uid", "seq": "user_seq"}), "addresses"
    )

    def process_batch(batch: Batch) -> None:
        batch_purchases = batch.cache(batch.rows)
        # A left join can't broadcast its left side, so it would shuffle all addresses every batch.
        buyer_addresses = semi_join(addresses, batch_purchases.select("uid"))
        joined = batch.cache(
            lookup_join(batch_purchases, buyer_addresses, ["uid"], "left")
        )
        batch.emit(joined.filter(F.isnotnull("user_seq")), orders)
        batch.emit(joined.filter(F.isnull("user_seq")), unmatched)

    purchases = stream_table(spark, data_dir, "purchases", job.max_bytes)
    job.run(
        purchases.select(F.col("seq").alias("purchase_seq"), "uid", "product"),
        process_batch,
    )
    return orders.read()


def orders_with_timeout(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    timeout: timedelta = USER_WAIT_TIMEOUT,
) -> DataFrame:
    """Join purchases to the address known on arrival, buffering unmatched ones up to `timeout`.

    Orders and expired purchases are written to separate tables; their union is returned.
    """
    job = job or Job.one_off(spark)
    schema = (
        "purchase_seq bigint, uid bigint, product string, address string, status string, "
        "wait_micros bigint"
    )
    orders = job.table("orders", schema)
    expired = job.table("expired", schema)
    address_join = BufferedAddressJoin(job, timeout)

    def process_batch(batch: Batch) -> None:
        outcomes = address_join.advance(batch, batch.rows).withColumnRenamed(
            "seq", "purchase_seq"
        )
        batch.emit(outcomes.filter(F.col("status") != "expired"), orders)
        batch.emit(outcomes.filter(F.col("status") == "expired"), expired)

    job.run_to_end(
        _stream_arrivals(spark, data_dir),
        process_batch,
        rate_limited=False,
        order=_MERGED_ORDER,
    )
    return orders.read().unionByName(expired.read())


def user_wait_tradeoff(
    spark: SparkSession,
    data_dir: str,
    timeout_seconds: Sequence[int] = CANDIDATE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Count the purchases that would ship or expire under each candidate user wait timeout."""
    users = read_table(spark, data_dir, "users")
    return count_outcomes_by_timeout(
        users, read_table(spark, data_dir, "purchases"), timeout_seconds
    )


def purchases_after_user_record(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    horizon: timedelta = REVIEW_HORIZON,
) -> DataFrame:
    """List the purchases that follow a sign-up or account change within `horizon`, for review."""
    job = job or Job.one_off(spark)
    table = job.table(
        "pairs",
        "user_seq bigint, purchase_seq bigint, uid bigint, address string, product string, "
        "gap_micros bigint",
    )
    interval_join = IntervalJoin(job, horizon)

    def process_batch(batch: Batch) -> None:
        batch.emit(interval_join.advance(batch, batch.rows), table)

    job.run(_stream_arrivals(spark, data_dir), process_batch, _MERGED_ORDER)
    return table.read()
