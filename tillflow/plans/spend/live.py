"""Streaming spend totals, averages and alerts, processed in `seq` order unless stated otherwise."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.skew import semi_join
from tillflow.operators.spend import (
    BLOCK_SIZE,
    filter_valid_purchases,
    moving_averages,
    detect_spikes,
    with_amount,
)
from tillflow.sources.tables import read_table, stream_table
from tillflow.streaming.backlog import BY_ARRIVAL, BY_SEQ
from tillflow.streaming.buyers import (
    BlockAverages,
    BuyerPurchaseState,
    ProductHistory,
    TimedBlockAverages,
)
from tillflow.streaming.job import Batch, Job

REPORT_EVERY = 5
BLOCK_TIMEOUT = timedelta(days=7)
GO_LIVE = datetime(2024, 2, 5, tzinfo=timezone.utc)


def _stream_valid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_purchases(stream_table(spark, data_dir, "purchases")).select(
        "uid", "seq", "amount"
    )


def every_fifth_spend(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    every: int = REPORT_EVERY,
) -> DataFrame:
    """Emit each buyer's cumulative spend on every fifth purchase."""
    job = job or Job.one_off(spark)
    totals = job.table(
        "totals", "uid bigint, purchase_no bigint, seq bigint, total double"
    )
    state = BuyerPurchaseState(job, memory=1)
    should_emit = F.col("is_new") & (F.col("purchase_no") % every == 0)

    def process_batch(batch: Batch) -> None:
        batch.emit(state.advance(batch, batch.rows).filter(should_emit), totals)

    job.run(_stream_valid_purchases(spark, data_dir), process_batch, BY_SEQ)
    return totals.read()


def moving_purchase_average(
    spark: SparkSession, data_dir: str, job: Job | None = None, size: int = BLOCK_SIZE
) -> DataFrame:
    """Emit the moving average of the buyer's last ten purchases after every purchase."""
    job = job or Job.one_off(spark)
    averages = job.table("averages", "seq bigint, uid bigint, average double")
    state = BuyerPurchaseState(job, memory=size)

    def process_batch(batch: Batch) -> None:
        numbered = state.advance(batch, batch.rows)
        batch.emit(moving_averages(numbered, size).filter("is_new"), averages)

    job.run(_stream_valid_purchases(spark, data_dir), process_batch, BY_SEQ)
    return averages.read()


def spend_spike_alerts(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Alert on purchases that exceed three times the buyer's latest block average."""
    job = job or Job.one_off(spark)
    alerts = job.table(
        "alerts", "seq bigint, uid bigint, amount double, baseline double"
    )
    averages = read_table(spark, data_dir, "averages")
    # Retain enough purchases for the longest incomplete block plus the preceding complete block.
    state = BuyerPurchaseState(job, memory=2 * BLOCK_SIZE - 1)

    def process_batch(batch: Batch) -> None:
        numbered = state.advance(batch, batch.rows)
        # Only a buyer's first block needs the stored average, and the state returns it in full.
        baselines = semi_join(
            averages, numbered.filter(F.col("purchase_no") == 1).select("uid")
        )
        batch.emit(detect_spikes(numbered, baselines).filter("is_new"), alerts)

    job.run(_stream_valid_purchases(spark, data_dir), process_batch, BY_SEQ)
    return alerts.read()


def backfill_then_stream_averages(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    go_live: datetime = GO_LIVE,
) -> DataFrame:
    """Backfill block averages up to `go_live`, then continue from the stream.

    The backfill is a single batch that shares the stream's state, so incomplete blocks carry over.
    """
    job = job or Job.one_off(spark)
    table = job.table(
        "averages", "uid bigint, window_no bigint, average double, from_history int"
    )
    job.pin(go_live=go_live)
    blocks = BlockAverages(job)
    purchases = read_table(spark, data_dir, "purchases")
    cutoff_df = purchases.filter(F.col("arrived_at") < go_live).agg(F.max("seq"))
    cutoff_seq = json.loads(
        job.remember("history_end", lambda: json.dumps(cutoff_df.first()[0]))
    )
    is_backfill = F.lit(False) if cutoff_seq is None else F.col("seq") <= cutoff_seq

    def process_batch(batch: Batch) -> None:
        backfill_count = F.count_if(is_backfill).alias("from_history")
        batch.emit(blocks.advance(batch, batch.rows, backfill_count), table)

    job.run_first(filter_valid_purchases(purchases.filter(is_backfill)), process_batch)
    job.run(
        _stream_valid_purchases(spark, data_dir).filter(~is_backfill),
        process_batch,
        BY_SEQ,
    )
    return table.read()


def count_window_with_timeout(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    idle: timedelta = BLOCK_TIMEOUT,
) -> DataFrame:
    """Average blocks of ten in arrival order, closing incomplete blocks after seven idle days."""
    job = job or Job.one_off(spark)
    table = job.table(
        "averages",
        "uid bigint, window_no bigint, purchases int, average double, closed_by string",
    )
    blocks = TimedBlockAverages(job, idle)
    purchases = with_amount(stream_table(spark, data_dir, "purchases"))
    projected = purchases.select("uid", "arrived_at", "seq", "amount")
    job.run(
        projected, lambda batch: batch.emit(blocks.advance(batch), table), BY_ARRIVAL
    )
    return table.read()


def every_fifth_product_history(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    every: int = REPORT_EVERY,
) -> DataFrame:
    """Emit each buyer's distinct product count and top product so far on every fifth purchase."""
    job = job or Job.one_off(spark)
    table = job.table(
        "summaries",
        "uid bigint, history_size bigint, seq bigint, distinct_products bigint, "
        "top_product string, top_count bigint",
    )
    history = ProductHistory(job)
    should_emit = F.col("history_size") % every == 0
    purchases = (
        stream_table(spark, data_dir, "purchases")
        .select("uid", "product", "seq")
        .dropna()
    )
    job.run(
        purchases,
        lambda batch: batch.emit(history.advance(batch).filter(should_emit), table),
        BY_SEQ,
    )
    return table.read()
