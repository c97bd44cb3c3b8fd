"""Exact percentiles for groups of any size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.ordered import KeyOrder, overall_sum, running_sum


def exact_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each key's `count` and the named percentiles of the integer column `value_col`.

    Uses the nearest-rank method: percentile p of n values is the value at rank ceil(p * n / 100).
    Spark's exact percentiles buffer a group's values in one task's memory; here they are counted
    and ranked in slices.
    """
    value_counts = df.groupBy(key_col, value_col).agg(F.count("*").alias("repeats"))
    aggs = {
        "reached": running_sum(F.col("repeats")),
        "count": overall_sum(F.col("repeats")),
    }
    ranked = KeyOrder.measure(df, [key_col], [value_col]).scan(value_counts, aggs)
    return ranked.groupBy(key_col).agg(
        F.max("count").alias("count"),
        *(
            F.min(
                F.when(F.col("reached") * 100 >= F.col("count") * p, F.col(value_col))
            ).alias(name)
            for name, p in percentiles.items()
        ),
    )
