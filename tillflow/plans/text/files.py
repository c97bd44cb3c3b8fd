"""Jobs that read and write text files. Without an output path they print to the console."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.lines import (
    explode_tokens,
    route_by_parity,
    word_frequencies,
    explode_words,
)
from tillflow.sinks.base import new_write_id
from tillflow.sinks.console import text_or_console_sink
from tillflow.sinks.rejects import reject_sink, route_rejects
from tillflow.sources.tables import read_table
from tillflow.sources.text import read_lines, stream_lines
from tillflow.streaming.job import Job, make_write_step


def copy_files(
    spark: SparkSession, input_path: str, output_path: str | None = None
) -> None:
    """Copy text files line by line, unchanged."""
    text_or_console_sink(output_path, "line").write(
        read_lines(spark, input_path), new_write_id()
    )


def copy_feed(job: Job, input_path: str, output_path: str | None = None) -> None:
    """Append the lines of every file that lands in a folder to the output, exactly once."""
    lines = stream_lines(job.spark, input_path, max_bytes=job.max_bytes)
    job.run(lines, make_write_step(text_or_console_sink(output_path, "line")))


def filter_tokens(
    spark: SparkSession, input_path: str, output_path: str | None = None
) -> None:
    """Write the comma-separated tokens that are non-numeric and longer than three characters."""
    words = explode_words(read_lines(spark, input_path))
    text_or_console_sink(output_path, "token").write(words, new_write_id())


def split_by_parity(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rejects_path: str | None = None,
    strict: bool = False,
) -> None:
    """Partition integers from text files into `route=even` and `route=odd` under a new path."""
    rejects = reject_sink(spark, rejects_path, "line string, reason string", strict)
    numbers = route_rejects(
        route_by_parity(read_lines(spark, input_path)), rejects, new_write_id()
    )
    lines = numbers.select("route", F.col("number").cast("string"))
    lines.write.partitionBy("route").text(output_path)


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the course lines on commas into trimmed tokens, including numeric ones."""
    return explode_tokens(read_table(spark, data_dir, "course_lines"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word frequencies for the comma-separated tokens of the course lines."""
    return word_frequencies(read_table(spark, data_dir, "course_lines"))
