"""Purchases that arrive before their account's first user record and can't ship immediately."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import micros_between
from tillflow.operators.skew import lookup_join
from tillflow.operators.spend import with_amount


def purchases_before_user(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return early purchases with their `wait_micros`, which is null if no user record arrived."""
    sign_ups = users.groupBy(F.col("id").alias("uid")).agg(
        F.min("arrived_at").alias("user_at")
    )
    keyed_purchases = purchases.filter(F.isnotnull("uid")).select(
        "seq", "uid", "arrived_at", "price"
    )
    return (
        lookup_join(keyed_purchases, sign_ups, ["uid"], "left")
        .withColumn(
            "wait_micros", micros_between(F.col("arrived_at"), F.col("user_at"))
        )
        .filter(F.isnull("wait_micros") | (F.col("wait_micros") > 0))
    )


def count_outcomes_by_timeout(
    users: DataFrame, purchases: DataFrame, timeouts: Sequence[int]
) -> DataFrame:
    """Count the `waited` and `expired` purchases for each timeout, in seconds.

    All timeouts are columns of a single aggregation, so the purchases are joined only once.
    """

    def aggregate_outcomes(timeout_seconds: int) -> Column:
        can_ship = F.coalesce(
            F.col("wait_micros") <= timeout_seconds * 1_000_000, F.lit(False)
        )
        expired_amount = F.sum(F.when(~can_ship, F.col("amount")))
        return F.struct(
            F.lit(timeout_seconds).alias("patience_seconds"),
            F.count_if(can_ship).alias("waited"),
            F.count_if(~can_ship).alias("expired"),
            F.coalesce(expired_amount, F.lit(0.0)).alias("expired_amount"),
        )

    early_purchases = with_amount(purchases_before_user(users, purchases))
    return early_purchases.agg(
        F.array(*map(aggregate_outcomes, timeouts)).alias("outcomes")
    ).select(F.inline("outcomes"))
