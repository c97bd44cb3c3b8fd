"""Sessionization of purchases, using spans that can be merged in any order.

Spans and sessions share the schema `uid, first_time, last_time, purchases, total`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import to_micros, micros_between, window_start
from tillflow.operators.spend import with_amount

SESSION_SCHEMA = "uid bigint, first_time timestamp, last_time timestamp, purchases bigint, total double"


def aggregate_purchase_spans(purchases: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each buyer's purchases into tumbling windows of length `gap`.

    Purchases in one window always belong to the same session. This reduces each account to one row
    per window before sorting, regardless of purchase volume.
    """
    return (
        with_amount(purchases.filter(F.isnotnull("uid") & F.isnotnull("event_time")))
        .groupBy("uid", window_start(F.col("event_time"), gap).alias("period"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("purchases"),
            F.sum("amount").alias("total"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each buyer's spans that overlap or are at most `gap` apart."""
    window = Window.partitionBy("uid").orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "is_apart",
            micros_between(previous_end, F.col("first_time")) > to_micros(gap),
        )
        .withColumn("session", F.count_if("is_apart").over(window))
        .groupBy("uid", "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("purchases").alias("purchases"),
            F.sum("total").alias("total"),
        )
        .drop("session")
    )
