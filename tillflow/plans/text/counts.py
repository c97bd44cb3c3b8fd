"""Running counts over a stream of lines, keyed by the exact text of each line."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import format_line_count
from tillflow.operators.skew import shuffle_partitions
from tillflow.sinks.append import TextFolder
from tillflow.sinks.base import Sink
from tillflow.sinks.console import text_or_console_sink
from tillflow.sinks.keyed import LogTable
from tillflow.sources.tables import stream_table
from tillflow.sources.text import stream_lines
from tillflow.streaming.backlog import BY_ARRIVAL
from tillflow.streaming.counts import ExpiringLineCounter, LineCounter, LineHistory
from tillflow.streaming.job import Batch, Job, make_write_step

REPORT_EVERY = 5
IDLE_TIMEOUT = timedelta(minutes=10)

# A sketch tracking this many lines overestimates a count by less than 0.03% of the stream size.
SKETCH_LINES = 10_000
MIN_FREQUENCY_RATIO = 0.004


def count_lines(
    job: Job, lines: DataFrame, *sinks: Sink, every: int = 1, keep_history: bool = False
) -> None:
    """Emit a line's running `total` and formatted `output_line` once per `every` occurrences.

    The total is never reset. With `keep_history` it is summed from a retained list of values.
    """
    job.pin(keep_history=keep_history)
    counter = LineHistory(job) if keep_history else LineCounter(job)
    output_line = format_line_count(F.col("line"), F.col("total"))

    def process_batch(batch: Batch) -> None:
        batch.emit(
            counter.advance(batch, every).withColumn("output_line", output_line), *sinks
        )

    job.run(lines.select("line"), process_batch)


def count_text_feed(
    job: Job,
    input_path: str,
    output_path: str | None = None,
    every: int = 1,
    keep_history: bool = False,
) -> None:
    """Run `count_lines` on a text file stream, writing to text files or the console."""
    lines = stream_lines(job.spark, input_path, max_bytes=job.max_bytes)
    sink = text_or_console_sink(output_path, "output_line")
    count_lines(job, lines, sink, every=every, keep_history=keep_history)


def _count_names(job: Job, data_dir: str, schema: str, **options) -> DataFrame:
    table = job.table("totals", schema)
    sink = TextFolder(job.output_path("text"), "output_line")
    lines = stream_table(job.spark, data_dir, "name_lines", job.max_bytes)
    count_lines(job, lines, table, sink, **options)
    return table.read()


def word_count(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Emit a line's running count on every occurrence in the name feed."""
    schema = "line string, total bigint, output_line string"
    counts = _count_names(job or Job.one_off(spark), data_dir, schema)
    return counts.withColumnRenamed("total", "running_count")


def every_fifth_total(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Emit a line's running count on every fifth occurrence in the name feed."""
    schema = "line string, total bigint, output_line string"
    return _count_names(job or Job.one_off(spark), data_dir, schema, every=REPORT_EVERY)


def every_fifth_from_history(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Retain one value per occurrence of a line and emit their sum on every fifth occurrence."""
    job = job or Job.one_off(spark)
    schema = "line string, history_size bigint, total bigint, output_line string"
    return _count_names(job, data_dir, schema, every=REPORT_EVERY, keep_history=True)


def final_count(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Maintain a table with the current count of each distinct line in the name feed."""
    job = job or Job.one_off(spark)
    table = job.keyed_table("counts", "line string, total bigint", ["line"])
    lines = stream_table(spark, data_dir, "name_lines", job.max_bytes)
    totals = lines.groupBy("line").agg(F.count("*").alias("total"))
    job.run_aggregation(totals, make_write_step(table), "update")
    return table.read()


def running_count_with_expiry(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    idle: timedelta = IDLE_TIMEOUT,
) -> DataFrame:
    """Emit running counts per line, expiring keys idle for ten minutes to limit state size."""
    job = job or Job.one_off(spark)
    counts = job.table("counts", "seq bigint, line string, running_count bigint")
    counter = ExpiringLineCounter(job, idle)
    lines = stream_table(spark, data_dir, "name_lines")
    job.run(lines, lambda batch: batch.emit(counter.advance(batch), counts), BY_ARRIVAL)
    return counts.read()


def approx_frequent_lines(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Report lines that make up at least 0.4% of the name feed, using a fixed-size sketch."""
    job = job or Job.one_off(spark)
    report = LogTable(
        spark, job.output_path("frequent_lines"), "line string, estimate bigint"
    )
    # Request more candidates than can reach the threshold, even if every count is overestimated.
    num_candidates = F.lit(int(2 / MIN_FREQUENCY_RATIO))
    top_k = F.call_function("approx_top_k", "line", num_candidates, F.lit(SKETCH_LINES))
    lines = stream_table(spark, data_dir, "name_lines", job.max_bytes)
    # One task merges all partial sketches, so the partition count must not grow with the input.
    lines = lines.coalesce(shuffle_partitions(spark))
    summary = lines.agg(F.count("*").alias("lines"), top_k.alias("top"))

    def process_batch(batch: Batch) -> None:
        estimates = batch.rows.select(
            "lines", F.inline("top").alias("line", "estimate")
        )
        is_frequent = F.col("estimate") >= F.col("lines") * MIN_FREQUENCY_RATIO
        report.replace(estimates.filter(is_frequent), batch.id)

    job.run_aggregation(summary, process_batch, "complete")
    return report.read()
