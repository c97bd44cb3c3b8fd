"""Event-time windows and sessions over purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import to_micros, add_duration, window_start
from tillflow.operators.sessions import (
    SESSION_SCHEMA,
    merge_spans,
    aggregate_purchase_spans,
)
from tillflow.operators.spend import filter_valid_purchases
from tillflow.records import PURCHASE
from tillflow.sinks.console import ConsoleSink
from tillflow.sources.tables import read_table, stream_table
from tillflow.streaming.backlog import BY_SEQ
from tillflow.streaming.job import Batch, Job
from tillflow.streaming.windows import WindowBuffer, WindowCounts, WindowSpend

BUYER_WINDOW = timedelta(seconds=2)
PRODUCT_WINDOW = timedelta(seconds=20)
ALLOWED_DELAY = timedelta(minutes=10)
MAX_CLOCK_LEAD = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=30)


def time_window_average(
    spark: SparkSession, data_dir: str, size: timedelta = BUYER_WINDOW
) -> DataFrame:
    """Return each buyer's average price per two-second window over historical purchases."""
    return (
        filter_valid_purchases(read_table(spark, data_dir, "purchases"))
        .groupBy("uid", F.window("event_time", f"{to_micros(size)} microseconds"))
        .agg(F.count("*").alias("purchases"), F.avg("amount").alias("average"))
        .select("uid", "window.*", "purchases", "average")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )


def live_window_average(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    delay: timedelta = ALLOWED_DELAY,
) -> DataFrame:
    """Emit each buyer's average price per two-second window once the window closes.

    A window closes when the watermark passes it or the input ends. The watermark trails the
    maximum event time by `delay` and advances between batches. A purchase timestamped more than
    ten minutes after its arrival counts in its window but doesn't advance the watermark.
    Purchases for a closed window are routed to the job's `late` table.
    """
    job = job or Job.one_off(spark)
    table = job.keyed_table(
        "averages",
        "uid bigint, window_start timestamp, window_end timestamp, purchases bigint, "
        "average double",
        ["uid", "window_start"],
    )
    late_table = job.table(
        "late", "seq bigint, uid bigint, amount double, event_time timestamp"
    )
    state = WindowSpend(job, BUYER_WINDOW, delay)
    event_time = F.col("event_time")
    time_cols = {
        "window_start": window_start(event_time, BUYER_WINDOW),
        "clock": F.when(
            event_time <= add_duration(F.col("arrived_at"), MAX_CLOCK_LEAD), event_time
        ),
    }
    derived_cols = {
        "window_end": add_duration(F.col("window_start"), BUYER_WINDOW),
        "average": F.col("amount") / F.col("purchases"),
    }

    def process_batch(batch: Batch) -> None:
        windowed = batch.rows.withColumns(time_cols)
        is_late = state.closed_earlier(batch)
        batch.save(
            state.advance(batch, windowed.filter(~is_late)).withColumns(derived_cols),
            table,
        )
        batch.emit(windowed.filter(is_late), late_table)

    timestamped = filter_valid_purchases(
        stream_table(spark, data_dir, "purchases")
    ).filter(event_time.isNotNull())
    projected = timestamped.select("seq", "arrived_at", "uid", "amount", event_time)
    job.run_to_end(projected, process_batch, rate_limited=False)
    return table.read()


def tumbling_product_count(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    size: timedelta = PRODUCT_WINDOW,
) -> DataFrame:
    """Count purchases per product and 20-second tumbling window, dropping late purchases."""
    job = job or Job.one_off(spark)
    table = job.table("counts", "window_start timestamp, product string, total bigint")
    state = WindowCounts(job, "product", size)

    def process_batch(batch: Batch) -> None:
        # Filter out null products afterwards, because those rows still advance the watermark.
        closed = state.advance(batch, state.on_time(batch))
        batch.emit(closed.filter(F.isnotnull("product")), table)

    purchases = stream_table(spark, data_dir, "purchases").select(
        "seq", "event_time", "product"
    )
    job.run_to_end(purchases, process_batch, rate_limited=False, order=BY_SEQ)
    return table.read()


def window_contents(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    size: timedelta = BUYER_WINDOW,
) -> DataFrame:
    """Buffer buyers' purchases until their two-second window closes, then store and print them."""
    job = job or Job.one_off(spark)
    schema = f"window_start timestamp, seq bigint, {PURCHASE.schema}"
    table = job.table("purchases", schema)
    console_sink = ConsoleSink("window_start", "uid", "price", "product", "event_time")
    state = WindowBuffer(job, schema, size)

    def process_batch(batch: Batch) -> None:
        closed = state.advance(batch, state.on_time(batch))
        batch.emit(closed.filter(F.isnotnull("uid")), table, console_sink)

    purchases = stream_table(spark, data_dir, "purchases")
    job.run_to_end(
        purchases.drop("arrived_at"), process_batch, rate_limited=False, order=BY_SEQ
    )
    return table.read()


def purchase_sessions(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sessionize each buyer's purchases, splitting on inactivity gaps of more than 30 minutes.

    Each batch upserts only the changed sessions. A late purchase may merge two sessions, in which
    case the superseded one is written as a tombstone with null `purchases`.
    """
    job = job or Job.one_off(spark)
    job.pin(session_gap=gap)
    sessions = job.keyed_table("sessions", SESSION_SCHEMA, ["uid", "first_time"])
    not_deleted = F.isnotnull("purchases")

    def process_batch(batch: Batch) -> None:
        spans = batch.cache(aggregate_purchase_spans(batch.rows, gap))
        existing = batch.cache(
            sessions.lookup(spans.select("uid"), before=batch.id).filter(not_deleted)
        )
        old_counts = existing.select(
            *sessions.keys, F.col("purchases").alias("earlier")
        )
        merged = merge_spans(spans.unionByName(existing), gap).join(
            old_counts, sessions.keys, "full"
        )
        batch.emit(
            merged.filter(~F.col("purchases").eqNullSafe(F.col("earlier"))), sessions
        )

    purchases = stream_table(spark, data_dir, "purchases", job.max_bytes)
    job.run(purchases.select("uid", "event_time", "price"), process_batch)
    return sessions.read().filter(not_deleted)
