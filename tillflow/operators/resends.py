"""Deduplication of purchases resent with a new `seq` by at-least-once delivery.

Two rows are duplicates if all six fields match under null-safe equality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.records import PURCHASE


def deduplicate_purchases(
    purchases: DataFrame, seen: DataFrame | None = None
) -> DataFrame:
    """Keep the row with the lowest `seq` for each purchase, excluding purchases in `seen`."""
    first_row_aggs = [
        F.min("seq").alias("seq"),
        F.min_by("arrived_at", "seq").alias("arrived_at"),
    ]
    if seen is None:
        return purchases.groupBy(*PURCHASE.fields).agg(*first_row_aggs)
    # Union the seen rows with a null `seq`; a null-safe anti-join would add a second shuffle.
    return (
        purchases.unionByName(seen.select(*PURCHASE.fields), allowMissingColumns=True)
        .groupBy(*PURCHASE.fields)
        .agg(*first_row_aggs, F.max(F.isnull("seq")).alias("is_seen"))
        .filter(~F.col("is_seen"))
        .drop("is_seen")
    )
