"""Per-key running counts and blocks that reset after an idle timeout.

Rows are ordered by `arrived_at`, then `seq`. Each row represents `weight` records, so a key's prior
state can be passed in as a single row.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import to_micros, micros_between
from tillflow.operators.ordered import (
    WindowAggregate,
    KeyOrder,
    preceding_max,
    running_max,
    running_sum,
)

_ORDER = ["arrived_at", "seq"]


def _idle_reset_passes(timeout: timedelta) -> list[dict[str, WindowAggregate]]:
    weight = F.col("weight")
    arrived_at = F.col("arrived_at")
    is_reset = F.isnull("_previous") | (
        micros_between(F.col("_previous"), arrived_at) > to_micros(timeout)
    )
    return [
        {"_count": running_sum(weight), "_previous": preceding_max(arrived_at)},
        {"_forgotten": running_max(F.when(is_reset, F.col("_count") - weight))},
    ]


def _count_since_reset() -> Column:
    return F.col("_count") - F.col("_forgotten")


def count_since_idle(df: DataFrame, key: str, timeout: timedelta) -> DataFrame:
    """Add a `running_count` per key that resets after a gap longer than `timeout`."""
    scanned = KeyOrder.measure(df, [key], _ORDER).scan(df, *_idle_reset_passes(timeout))
    return scanned.select(*df.columns, _count_since_reset().alias("running_count"))


def split_blocks_with_timeout(
    purchases: DataFrame, size: int, timeout: timedelta
) -> DataFrame:
    """Split each buyer's purchases into blocks that end after `size` purchases or an idle timeout.

    An input row with a `window_no` carries over the buyer's most recent block. The result has the
    same shape: one row per block with its `weight`, total `amount` and latest `arrived_at`.
    """
    is_block_start = (_count_since_reset() - F.col("weight")) % size == 0
    block_increment = F.coalesce(F.col("window_no") + 1, is_block_start.cast("bigint"))
    passes = [*_idle_reset_passes(timeout), {"_blocks": running_sum(block_increment)}]
    return (
        KeyOrder.measure(purchases, ["uid"], _ORDER)
        .scan(purchases, *passes)
        .groupBy("uid", (F.col("_blocks") - 1).alias("window_no"))
        .agg(
            F.sum("weight").alias("weight"),
            F.sum("amount").alias("amount"),
            F.max("arrived_at").alias("arrived_at"),
        )
    )
