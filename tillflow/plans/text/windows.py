"""Line counts over tumbling arrival-time windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.text import format_line_count
from tillflow.functions.times import add_duration, window_start
from tillflow.sinks.append import TextFolder
from tillflow.sinks.base import Sink
from tillflow.sinks.console import text_or_console_sink
from tillflow.sources.tables import stream_table
from tillflow.sources.text import stream_lines
from tillflow.streaming.backlog import BY_ARRIVAL, FeedOrder
from tillflow.streaming.counts import add_to_stored_totals
from tillflow.streaming.job import Batch, Job, make_write_step
from tillflow.streaming.windows import WindowCounts

WINDOW = timedelta(seconds=20)
TOP_N = 3

# Recorded timestamps can be out of order, so their windows stay open for this long.
ALLOWED_DELAY = WINDOW


def with_batch_timestamp(stream: DataFrame, col_name: str = "arrived_at") -> DataFrame:
    """Add the micro-batch timestamp, which Spark checkpoints and reuses on replay."""
    return stream.withColumn(col_name, F.current_timestamp())


def _assign_windows(lines: DataFrame, size: timedelta, *extra_cols: str) -> DataFrame:
    start = window_start(F.col("arrived_at"), size).alias("window_start")
    return lines.select(start, "line", *extra_cols)


def count_per_window(
    job: Job,
    lines: DataFrame,
    *sinks: Sink,
    size: timedelta = WINDOW,
    delay: timedelta = timedelta(),
    order: FeedOrder | None = None,
) -> DataFrame:
    """Emit each line's `total` once per `arrived_at` window, and return the full totals table.

    A window is emitted when the input ends, or when a window opens that starts at least `delay`
    after its end. Late lines are not dropped: they update the stored total, which is written to
    the job's `corrections` output instead of `sinks`. Pass an `order` if the stream isn't
    rate-limited.
    """
    counts = WindowCounts(job, "line", size, delay)
    schema = "window_start timestamp, line string, total bigint"
    table = job.keyed_table("window_totals", schema, ["window_start", "line"])
    corrections = TextFolder(job.output_path("corrections"), "output_line")

    def format_totals(totals: DataFrame) -> DataFrame:
        end = add_duration(F.col("window_start"), size).alias("window_end")
        output_line = format_line_count(F.col("line"), F.col("total")).alias(
            "output_line"
        )
        return totals.select("window_start", end, "line", "total", output_line)

    def process_batch(batch: Batch) -> None:
        closed = counts.advance(batch, batch.rows)
        is_late = counts.closed_earlier(batch)
        totals = closed.filter(~is_late)
        late_counts = closed.filter(is_late)
        if not late_counts.isEmpty():
            corrected = batch.cache(add_to_stored_totals(batch, table, late_counts))
            batch.emit(format_totals(corrected), corrections)
            totals = totals.unionByName(corrected)
        batch.save(totals, table)
        batch.emit(format_totals(closed.filter(~is_late)), *sinks)

    windowed = _assign_windows(lines, size, *(order.columns if order else ()))
    job.run_to_end(windowed, process_batch, rate_limited=order is None, order=order)
    return format_totals(table.read())


def count_text_feed_per_window(
    job: Job, input_path: str, output_path: str | None = None, size: timedelta = WINDOW
) -> None:
    """Run `count_per_window` on text files by processing time, writing to files or the console."""
    lines = with_batch_timestamp(
        stream_lines(job.spark, input_path, max_bytes=job.max_bytes)
    )
    count_per_window(
        job, lines, text_or_console_sink(output_path, "output_line"), size=size
    )


def windowed_count(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    delay: timedelta = ALLOWED_DELAY,
) -> DataFrame:
    """Count each line of the name feed per 20-second window of recorded arrival time."""
    job = job or Job.one_off(spark)
    sink = TextFolder(job.output_path("text"), "output_line")
    lines = stream_table(spark, data_dir, "name_lines")
    return count_per_window(job, lines, sink, delay=delay, order=BY_ARRIVAL)


def windowed_count_wall_clock(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Count each line per 20-second processing-time window, as for a feed without timestamps."""
    job = job or Job.one_off(spark)
    lines = with_batch_timestamp(
        stream_table(spark, data_dir, "name_lines", job.max_bytes)
    )
    return count_per_window(
        job, lines, TextFolder(job.output_path("text"), "output_line")
    )


def ingestion_time(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Store each line with its ingestion time so processing-time results can be reproduced."""
    job = job or Job.one_off(spark)
    table = job.table("lines", "seq bigint, line string, ingested_at timestamp")
    lines = stream_table(spark, data_dir, "name_lines", job.max_bytes)
    job.run(with_batch_timestamp(lines, "ingested_at"), make_write_step(table))
    return table.read()


def top_lines_per_window(
    spark: SparkSession, data_dir: str, job: Job | None = None, top_n: int = TOP_N
) -> DataFrame:
    """Track the three most frequent lines per 20-second window, breaking ties by code point."""
    job = job or Job.one_off(spark)
    job.pin(places=top_n)
    counts = job.keyed_state(
        "counts",
        "window_start timestamp, line string, total bigint",
        ["window_start", "line"],
    )
    top_lines = job.keyed_table(
        "leaders",
        "window_start timestamp, place int, line string, total bigint",
        ["window_start"],
    )
    # Spark also applies the rank limit before the shuffle, so a hot window shuffles few rows.
    rank = F.row_number().over(
        Window.partitionBy("window_start").orderBy(F.desc("total"), "line")
    )

    def process_batch(batch: Batch) -> None:
        batch_counts = batch.rows.groupBy(counts.keys).agg(F.count("*").alias("total"))
        updated_counts = batch.cache(add_to_stored_totals(batch, counts, batch_counts))
        batch.emit(updated_counts, counts)
        # Counts never decrease, so the only candidates are the previous top N and updated lines.
        ranked = (
            top_lines.lookup(updated_counts.select("window_start"), before=batch.id)
            .unionByName(updated_counts, allowMissingColumns=True)
            .groupBy(counts.keys)
            .agg(F.max("total").alias("total"))
            .withColumn("place", rank)
        )
        batch.emit(ranked.filter(F.col("place") <= top_n), top_lines)

    job.run(
        _assign_windows(
            stream_table(spark, data_dir, "name_lines", job.max_bytes), WINDOW
        ),
        process_batch,
    )
    return top_lines.read()
