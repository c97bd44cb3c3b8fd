"""Archive, republish, rewrite and monitor message topics."""

from collections.abc import Iterable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.functions.times import to_micros, micros_between, utc_date, window_start
from tillflow.operators.messages import (
    decode,
    encode,
    mark_processed,
    with_message_text,
    realign_purchases,
)
from tillflow.operators.ordered import preceding_max, scan
from tillflow.records import LAYOUTS, ORDER, PURCHASE, USER, RecordLayout
from tillflow.sinks.base import Sink, new_write_id
from tillflow.sinks.console import ConsoleSink
from tillflow.sinks.rejects import (
    reject_sink,
    filter_rejected,
    route_rejects,
    write_with_rejects,
)
from tillflow.sources.tables import (
    SCHEMAS,
    read_archived_topics,
    read_table,
    stream_archived_topics,
    stream_table,
)
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.job import Batch, Job, make_write_step

REWRITE_FROM, REWRITE_TO = "test", "test-out"
SILENCE_THRESHOLD = timedelta(seconds=10)

# Rejected messages retain their raw payload so they can be replayed once the cause is fixed.
BAD_MESSAGE_SCHEMA = f"{SCHEMAS['topic_messages']}, reason string"


def rewrite_messages(job: Job, messages: DataFrame, topic: Sink) -> None:
    """Mark every message as processed, publish it and print it."""
    job.run(mark_processed(messages), make_write_step(topic, ConsoleSink("message")))


def archive_messages(job: Job, messages: DataFrame, layout: RecordLayout) -> DataFrame:
    """Append a topic to a typed table and return the table. Malformed messages are rejected."""
    table = job.table(layout.topic, f"seq bigint, {layout.schema}")
    rejects = job.rejects("bad_messages", BAD_MESSAGE_SCHEMA)

    def process_batch(batch: Batch) -> None:
        write_with_rejects(batch.cache(batch.rows), table, rejects, batch.id)

    job.run(decode(messages, layout), process_batch)
    return table.read()


def bad_messages(decoded: Iterable[DataFrame]) -> DataFrame:
    """Union the messages that failed to decode across topics with different layouts."""
    columns = ["seq", "topic", "arrived_at", "payload", "reason"]
    return reduce(
        DataFrame.union, (filter_rejected(df).select(columns) for df in decoded)
    )


def quarantine_messages(job: Job, messages: DataFrame) -> DataFrame:
    """Append messages that fail to decode to a quarantine table, and return that table."""
    quarantine = job.table("quarantine", BAD_MESSAGE_SCHEMA)
    decoded = (
        decode(messages.filter(F.col("topic") == topic), layout)
        for topic, layout in LAYOUTS.items()
    )
    job.run(bad_messages(decoded), make_write_step(quarantine))
    return quarantine.read()


def publish_records(
    records: DataFrame,
    layout: RecordLayout,
    topic: Sink,
    rejects_path: str | None = None,
    strict: bool = False,
) -> None:
    """Publish typed records, ordered by `seq` if present, rejecting those that can't be encoded."""
    schema = f"{records.schema.toDDL()}, reason string"
    rejects = reject_sink(records.sparkSession, rejects_path, schema, strict)
    write_with_rejects(encode(records, layout), topic, rejects, new_write_id())


def topic_rewrite(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Mark every message of topic `test` as processed, and publish it to `test-out`."""
    job = job or Job.one_off(spark)
    topic = FolderTopic(spark, job.output_path("topics"), REWRITE_TO)
    messages = stream_archived_topics(
        spark, data_dir, REWRITE_FROM, max_bytes=job.max_bytes
    )
    rewrite_messages(job, messages, topic)
    return with_message_text(topic.read()).select("message")


def decode_users(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Archive the users topic as a typed table."""
    job = job or Job.one_off(spark)
    messages = stream_archived_topics(
        spark, data_dir, USER.topic, max_bytes=job.max_bytes
    )
    return archive_messages(job, messages, USER)


def decode_purchases(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Archive the purchases topic as a typed table."""
    job = job or Job.one_off(spark)
    messages = stream_archived_topics(
        spark, data_dir, PURCHASE.topic, max_bytes=job.max_bytes
    )
    return archive_messages(job, messages, PURCHASE)


def decode_transport_orders(
    spark: SparkSession,
    data_dir: str,
    rejects_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Decode published orders, repairing timestamps with milliseconds in the seconds field."""
    rejects = reject_sink(spark, rejects_path, BAD_MESSAGE_SCHEMA, strict)
    orders = decode(read_archived_topics(spark, data_dir, ORDER.topic), ORDER)
    return route_rejects(orders, rejects, new_write_id()).select(
        "seq", *ORDER.fields, "repaired"
    )


def _republish(
    records: DataFrame, layout: RecordLayout, rejects_path: str | None, strict: bool
) -> DataFrame:
    spark = records.sparkSession
    topic = FolderTopic(spark, storage.new_work_folder(spark, "topics"), layout.topic)
    publish_records(records, layout, topic, rejects_path, strict)
    return with_message_text(topic.read()).select("seq", "message")


def encode_users(
    spark: SparkSession,
    data_dir: str,
    rejects_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Republish the stored users as topic messages."""
    return _republish(read_table(spark, data_dir, "users"), USER, rejects_path, strict)


def encode_purchases(
    spark: SparkSession,
    data_dir: str,
    rejects_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Republish the stored purchases as topic messages, preserving per-buyer ordering."""
    return _republish(
        read_table(spark, data_dir, "purchases"), PURCHASE, rejects_path, strict
    )


def dead_letters(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Quarantine every user, purchase and order message that can't be decoded, with the reason."""
    job = job or Job.one_off(spark)
    messages = stream_archived_topics(
        spark, data_dir, *LAYOUTS, max_bytes=job.max_bytes
    )
    quarantined = quarantine_messages(job, messages)
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return quarantined.select("topic", "seq", "reason", payload_bytes)


def recovered_purchases(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Recover purchases that fail to decode only because their text fields contain commas.

    The result has the same schema as `decode_purchases` and no overlapping rows, so the two can be
    unioned.
    """
    job = job or Job.one_off(spark)
    table = job.table("recovered", f"seq bigint, {PURCHASE.schema}")
    messages = stream_archived_topics(
        spark, data_dir, PURCHASE.topic, max_bytes=job.max_bytes
    )
    rejected = filter_rejected(decode(messages, PURCHASE))
    job.run(
        realign_purchases(rejected.select("seq", "payload")), make_write_step(table)
    )
    return table.read()


def topic_silences(
    spark: SparkSession, data_dir: str, threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Report the count and duration of message gaps longer than `threshold`, by topic and end date.

    This shows outages, and how long a job that merges two streams must wait for the idle one.
    A qualifying gap can't fit inside a window of length `threshold`, so messages are pre-aggregated
    to each window's first and last arrival. The sort then scales with time span, not volume.
    """
    windows = (
        read_table(spark, data_dir, "topic_messages")
        .groupBy("topic", window_start(F.col("arrived_at"), threshold).alias("period"))
        .agg(
            F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at")
        )
    )
    materialized = storage.materialize(windows, "topic-periods")
    return (
        scan(
            materialized,
            ["topic"],
            ["period"],
            quiet_since=preceding_max(F.col("last_at")),
        )
        .withColumn(
            "quiet_micros", micros_between(F.col("quiet_since"), F.col("first_at"))
        )
        .filter(F.col("quiet_micros") > to_micros(threshold))
        .groupBy("topic", utc_date(F.col("first_at")).alias("end_date"))
        .agg(
            F.count("*").alias("silences"),
            F.sum("quiet_micros").alias("total_micros"),
            F.max("quiet_micros").alias("longest_micros"),
        )
    )


def topic_traffic(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Report each topic's hourly volume and offsets, for monitoring and for planning a replay."""
    job = job or Job.one_off(spark)
    hour = window_start(F.col("arrived_at"), timedelta(hours=1)).alias("hour_start")
    traffic = (
        stream_table(spark, data_dir, "topic_messages", job.max_bytes)
        .groupBy("topic", hour)
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("payload")).alias("null_payloads"),
            F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias(
                "payload_bytes"
            ),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    schema = traffic.schema.toNullable().toDDL()
    report = job.keyed_table("traffic", schema, ["topic", "hour_start"])
    job.run_aggregation(traffic, make_write_step(report), "update")
    return report.read()
