"""Buyer spend metrics: running totals and averages over blocks of consecutive purchases.

A purchase is valid if it has a `uid` and an amount. `number_purchases` assigns each a per-buyer row
number, which the other operators build on. They group by block (a count-based tumbling window)
rather than by buyer, so groups stay small even for high-volume accounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.numbers import amount, floor_div, is_finite
from tillflow.operators.columns import with_columns_evaluated_once
from tillflow.operators.ordered import KeyOrder, running_count, running_sum

BLOCK_SIZE = 10
SPIKE_FACTOR = 3
SPIKE_TOLERANCE = 1e-6

_MOVING_SEGMENT_ROWS = 1_000


def with_amount(purchases: DataFrame) -> DataFrame:
    """Parse `price` into `amount`, which is null if the price is missing or unparseable."""
    return with_columns_evaluated_once(purchases, amount=amount(F.col("price")))


def validate_prices(purchases: DataFrame) -> DataFrame:
    """Add `amount`, and a `reason` if the price is missing or unparseable."""
    reason = F.when(F.isnull("price"), "missing").when(F.isnull("amount"), "unreadable")
    return with_amount(purchases).withColumn("reason", reason)


def filter_valid_purchases(purchases: DataFrame) -> DataFrame:
    """Keep the purchases with a non-null `uid` and `amount`."""
    return with_amount(purchases).filter(F.isnotnull("uid") & F.isnotnull("amount"))


def measure_buyer_ordering(purchases: DataFrame) -> KeyOrder:
    return KeyOrder.measure(purchases, ["uid"], ["seq"])


def number_purchases(
    purchases: DataFrame, key_order: KeyOrder | None = None
) -> DataFrame:
    """Return valid purchases with a 1-based `purchase_no` and running `total` per buyer."""
    aggs = {"purchase_no": running_count(), "total": running_sum(F.col("amount"))}
    return (key_order or measure_buyer_ordering(purchases)).scan(
        filter_valid_purchases(purchases), aggs
    )


def window_no(size: int = BLOCK_SIZE) -> Column:
    """Return the 0-based block index of a numbered purchase."""
    return floor_div(F.col("purchase_no") - 1, size).alias("window_no")


def blocks(
    numbered_purchases: DataFrame, *extra_aggs: Column, size: int = BLOCK_SIZE
) -> DataFrame:
    """Aggregate every block, full or partial, including any `extra_aggs`."""
    return numbered_purchases.groupBy("uid", window_no(size)).agg(
        F.count("*").alias("purchases"),
        F.sum("amount").alias("total"),
        F.avg("amount").alias("average"),
        F.max_by("seq", "purchase_no").alias("last_seq"),
        *extra_aggs,
    )


def full_blocks(
    numbered_purchases: DataFrame, *extra_aggs: Column, size: int = BLOCK_SIZE
) -> DataFrame:
    return blocks(numbered_purchases, *extra_aggs, size=size).filter(
        F.col("purchases") == size
    )


def latest_averages(completed_blocks: DataFrame) -> DataFrame:
    return completed_blocks.groupBy("uid").agg(
        F.max_by("average", "window_no").alias("average")
    )


def summarise_buyers(
    numbered_purchases: DataFrame, size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each buyer's overall totals, latest full-block average and partial-block totals."""
    is_full = F.col("purchases") == size
    last_time = F.max("event_time").alias("last_time")
    return (
        blocks(numbered_purchases, last_time, size=size)
        .groupBy("uid")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("total").alias("total"),
            F.max("last_time").alias("last_time"),
            F.max_by("average", F.when(is_full, F.col("window_no"))).alias("average"),
            F.sum(F.when(~is_full, F.col("purchases")).otherwise(0))
            .cast("int")
            .alias("pending"),
            F.sum(F.when(~is_full, F.col("total")).otherwise(0)).alias("pending_total"),
        )
    )


def moving_averages(numbered_purchases: DataFrame, size: int = BLOCK_SIZE) -> DataFrame:
    """Add the moving `average` of a buyer's last `size` purchases, keeping only full windows.

    Each buyer's purchases are partitioned into segments, and the trailing rows of each segment are
    replicated into the next so that windows can cross segment boundaries.
    """
    segment_size = max(_MOVING_SEGMENT_ROWS, size)
    segment = floor_div(F.col("purchase_no"), segment_size)
    last_segment = floor_div(F.col("purchase_no") + size - 1, segment_size)
    window = (
        Window.partitionBy("uid", "_segment")
        .orderBy("purchase_no")
        .rowsBetween(1 - size, 0)
    )
    return (
        numbered_purchases.withColumn(
            "_segment", F.explode(F.sequence(segment, last_segment))
        )
        .withColumn("average", F.avg("amount").over(window))
        .filter((F.col("_segment") == segment) & (F.col("purchase_no") >= size))
        .drop("_segment")
    )


def detect_spikes(
    numbered_purchases: DataFrame, stored_averages: DataFrame, size: int = BLOCK_SIZE
) -> DataFrame:
    """Add `baseline` and keep the purchases whose amount exceeds three times that value.

    The baseline is the previous block's average, or the stored average for a buyer's first block.
    """
    baseline = F.col("baseline")
    block_baselines = full_blocks(numbered_purchases, size=size).select(
        "uid", F.col("window_no") + 1, "average"
    )
    baselines = (
        block_baselines.union(stored_averages.select("uid", F.lit(0), "average"))
        .toDF("uid", "window_no", "baseline")
        .filter(is_finite(baseline) & (baseline > SPIKE_TOLERANCE))
    )
    return (
        numbered_purchases.select("*", window_no(size))
        .join(baselines, ["uid", "window_no"])
        .filter(F.col("amount") - SPIKE_FACTOR * baseline > SPIKE_TOLERANCE)
    )
