"""Readers for UTF-8 text files, with one `line` per row."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow import storage


def _require_path(path: str) -> str:
    if not path:
        raise ValueError("An input path is required")
    return path


def _scan(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.text(
        storage.escape_glob_path(spark, _require_path(path)), recursiveFileLookup=True
    )
    return df.select(F.col("value").alias("line"), "_metadata.*")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, or recursively from all files in a folder."""
    return _scan(spark, path).select("line")


def read_lines_by_file(spark: SparkSession, path: str) -> DataFrame:
    return _scan(spark, path).select("file_name", "line")


def stream_lines(
    spark: SparkSession,
    path: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the files under a folder, optionally limiting batches by either file count or size."""
    reader = storage.file_stream_reader(spark, max_bytes).option(
        "recursiveFileLookup", True
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(storage.stream_path(spark, _require_path(path))).toDF("line")


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read `seq, file_name, line`, where `seq` numbers lines from 1 across files in path order.

    Lines are materialized with their position in their file split, then offset by the line counts
    of the preceding splits. Scanning the files twice would be unsafe, because split boundaries
    change when executors are added or removed. `parse` is applied before materializing.
    """
    split_keys = ["file_path", "file_block_start"]
    row_id = F.monotonically_increasing_id().alias("row_id")
    indexed_df = _scan(spark, path).select(*split_keys, row_id, "file_name", "line")
    lines = storage.materialize(parse(indexed_df), "lines")
    preceding_count = F.sum("lines").over(Window.orderBy(*split_keys)) - F.col("lines")
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.min("row_id").alias("first_id"))
        .select(*split_keys, (preceding_count + 1 - F.col("first_id")).alias("shift"))
    )
    # Materialize the offsets so Spark knows their size and can broadcast them if small enough.
    joined_df = lines.join(storage.materialize(split_offsets, "splits"), split_keys)
    seq = (F.col("row_id") + F.col("shift")).alias("seq")
    return joined_df.select(seq, *lines.columns).drop(*split_keys, "row_id")
