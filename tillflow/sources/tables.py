"""Readers for the shop's tables. Each is a `NAME.parquet` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.records import PURCHASE, USER

# `seq` is a row's sequence number within its feed, and `arrived_at` is its ingestion time.
SCHEMAS = {
    "purchases": f"seq bigint, arrived_at timestamp, {PURCHASE.schema}",
    "users": f"seq bigint, arrived_at timestamp, {USER.schema}",
    "averages": "uid bigint, average double",
    "topic_messages": "seq bigint, topic string, arrived_at timestamp, payload binary",
    "user_csv": "seq bigint, file_name string, line string",
    "purchase_csv": "seq bigint, file_name string, line string",
    "name_lines": "seq bigint, arrived_at timestamp, line string",
    "course_lines": "line string",
    "number_lines": "line string",
    "audit_lines": "worker string, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Read a table as a stream. Each micro-batch contains the files added since the previous one.

    Rows in files that arrive together may be out of order, so `max_bytes` is only safe for
    order-independent jobs. Other jobs split large batches by their ordering columns instead.
    """
    path = storage.stream_path(spark, f"{data_dir}/{name}.parquet")
    return (
        storage.file_stream_reader(spark, max_bytes).schema(SCHEMAS[name]).parquet(path)
    )


def read_archived_topics(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages").filter(
        F.col("topic").isin(*topics)
    )


def stream_archived_topics(
    spark: SparkSession, data_dir: str, *topics: str, max_bytes: int | None = None
) -> DataFrame:
    messages = stream_table(spark, data_dir, "topic_messages", max_bytes)
    return messages.filter(F.col("topic").isin(*topics))
