"""Row-level late data detection.

A row's watermark is the maximum `event_time` of the preceding rows in the feed, and the row is late
if its window ends at or before that watermark. Unlike Spark's built-in watermark, which advances
only between micro-batches, this makes the result independent of micro-batch boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import micros_between, add_duration, window_start
from tillflow.operators.ordered import preceding_max, scan
from tillflow.operators.spend import with_amount


def with_watermark(df: DataFrame, window_size: timedelta) -> DataFrame:
    """Add window bounds, `watermark` and `is_late`, dropping rows with a null `event_time`."""
    event_time = F.col("event_time")
    start = window_start(event_time, window_size)
    end = add_duration(start, window_size)
    watermarked = scan(
        df.filter(event_time.isNotNull()),
        [],
        ["seq"],
        watermark=preceding_max(event_time),
    )
    is_late = F.coalesce(end <= F.col("watermark"), F.lit(False))
    return watermarked.withColumns(
        {"window_start": start, "window_end": end, "is_late": is_late}
    )


def count_dropped_by_delay(
    purchases: DataFrame, window_size: timedelta, delays: Sequence[int]
) -> DataFrame:
    """Return the dropped purchase count, buyer count and amount per watermark delay, in seconds.

    All delays are columns of a single aggregation, so a delay that drops nothing still gets a row.
    """
    late_purchases = with_amount(
        with_watermark(purchases, window_size).filter("is_late")
    )
    lateness_micros = micros_between(F.col("window_end"), F.col("watermark"))
    buyer_aggs, global_aggs = [], []
    for index, delay in enumerate(delays):
        is_dropped = lateness_micros >= delay * 1_000_000
        count_col = f"rows_{index}"
        amount_col = f"money_{index}"
        buyer_aggs += [
            F.count_if(is_dropped).alias(count_col),
            F.sum(F.when(is_dropped, F.col("amount"))).alias(amount_col),
        ]
        global_aggs.append(
            F.struct(
                F.lit(delay).alias("delay_seconds"),
                F.coalesce(F.sum(count_col), F.lit(0)).alias("dropped"),
                F.count(F.when(F.col(count_col) > 0, F.col("uid"))).alias("buyers"),
                F.coalesce(F.sum(amount_col), F.lit(0.0)).alias("dropped_amount"),
            )
        )
    drop_stats = (
        late_purchases.groupBy("uid")
        .agg(*buyer_aggs)
        .agg(F.array(*global_aggs).alias("losses"))
    )
    return drop_stats.select(F.inline("losses"))
