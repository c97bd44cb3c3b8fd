"""Strategies for joining user records and purchases into transport orders.

Strategies that depend on arrival order take the union of both feeds from `arrivals`. Plain joins
take the outputs of `select_users` and `select_purchases`. Orders always ship to the user's address,
never to the invoice address.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import floor_div
from tillflow.functions.times import to_micros, micros_between
from tillflow.operators.ordered import overall_min, running_max, running_min, scan
from tillflow.operators.skew import lookup_join, skew_join

ARRIVAL_SCHEMA = (
    "is_purchase boolean, seq bigint, arrived_at timestamp, uid bigint, "
    "address string, product string"
)

# `seq` is not comparable across feeds, so sort by arrival time, with user records first on ties.
ARRIVAL_ORDER = ["arrived_at", "is_purchase", "seq"]


def arrivals(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union both feeds, keeping only the columns an order needs and rows with an account ID."""
    null_string = F.lit(None).cast("string")
    return (
        users.select(F.lit(False), "seq", "arrived_at", "id", "address", null_string)
        .union(
            purchases.select(
                F.lit(True), "seq", "arrived_at", "uid", null_string, "product"
            )
        )
        .toDF("is_purchase", "seq", "arrived_at", "uid", "address", "product")
        .filter(F.isnotnull("uid"))
    )


def select_users(events: DataFrame) -> DataFrame:
    return events.filter(~F.col("is_purchase")).select(
        "uid",
        F.col("seq").alias("user_seq"),
        F.col("arrived_at").alias("user_at"),
        "address",
    )


def select_purchases(events: DataFrame) -> DataFrame:
    return events.filter("is_purchase").select(
        "uid",
        F.col("seq").alias("purchase_seq"),
        F.col("arrived_at").alias("purchase_at"),
        "product",
    )


def join_all_pairs(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Join user records and purchases on `uid`, creating an order per pair at the later arrival."""
    orders = skew_join(purchases, users, ["uid"])
    created_at = F.greatest("user_at", "purchase_at").alias("created_at")
    return orders.select(
        "user_seq", "purchase_seq", "uid", "address", "product", created_at
    )


def build_all_orders(events: DataFrame) -> DataFrame:
    return join_all_pairs(select_users(events), select_purchases(events))


def join_within_horizon(
    users: DataFrame, purchases: DataFrame, horizon: timedelta
) -> DataFrame:
    """Interval-join each user record to the purchases that arrive up to `horizon` after it.

    Time is bucketed by `horizon`, so a record only joins against its own bucket and the next.
    """

    def time_bucket(time_col: str) -> Column:
        return floor_div(F.unix_micros(time_col), to_micros(horizon))

    candidate_buckets = F.explode(
        F.array(time_bucket("user_at"), time_bucket("user_at") + 1)
    )
    pairs = skew_join(
        purchases.withColumn("period", time_bucket("purchase_at")),
        users.withColumn("period", candidate_buckets),
        ["uid", "period"],
    )
    gap = micros_between(F.col("user_at"), F.col("purchase_at"))
    return pairs.filter(gap.between(0, to_micros(horizon))).select(
        "user_seq", "purchase_seq", "uid", "address", "product", gap.alias("gap_micros")
    )


def _user_record() -> Column:
    return F.when(~F.col("is_purchase"), F.struct("arrived_at", "seq", "address"))


def with_first_pair(events: DataFrame) -> DataFrame:
    """Add the account's `first_user` and `first_purchase`, each null until it has arrived."""
    purchase = F.when(F.col("is_purchase"), F.struct("arrived_at", "seq", "product"))
    return scan(
        events,
        ["uid"],
        ARRIVAL_ORDER,
        first_user=running_min(_user_record()),
        first_purchase=running_min(purchase),
    )


def join_first_pair(events: DataFrame) -> DataFrame:
    """Return the `with_first_pair` rows with a complete pair, using an aggregate, not a window."""
    sort_key = F.struct(*ARRIVAL_ORDER).alias("place")
    is_purchase = F.col("is_purchase")
    first_records = events.groupBy("uid").agg(
        F.min(F.when(~is_purchase, F.struct(sort_key, "address"))).alias("first_user"),
        F.min(F.when(is_purchase, F.struct(sort_key, "product"))).alias(
            "first_purchase"
        ),
    )
    paired_from = F.greatest("first_user.place", "first_purchase.place")
    return lookup_join(events, first_records.filter(has_pair()), ["uid"]).filter(
        sort_key >= paired_from
    )


def has_pair() -> Column:
    return F.isnotnull("first_user") & F.isnotnull("first_purchase")


def first_pair_orders(enriched_events: DataFrame) -> DataFrame:
    """Emit an account's first pair for every event in either feed, once the pair is complete."""
    return enriched_events.filter(has_pair()).select(
        "is_purchase",
        F.col("seq").alias("trigger_seq"),
        "uid",
        "first_user.address",
        "first_purchase.product",
        F.col("arrived_at").alias("created_at"),
    )


def enrich_purchases_with_user(events: DataFrame) -> DataFrame:
    """Return purchases with the `known_user` as of arrival and the account's overall `first_user`."""
    return scan(
        events,
        ["uid"],
        ARRIVAL_ORDER,
        known_user=running_max(_user_record()),
        first_user=overall_min(_user_record()),
    ).filter("is_purchase")


def assign_shipping_status(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Add each purchase's `address`, `status` and the `wait_micros` until it could ship."""
    wait_micros = micros_between(F.col("arrived_at"), F.col("first_user.arrived_at"))

    def choose_by_status(if_immediate: Column, if_waited: Column) -> Column:
        return F.when(F.isnotnull("known_user"), if_immediate).when(
            wait_micros <= to_micros(timeout), if_waited
        )

    return (
        enrich_purchases_with_user(events)
        .withColumns(
            {
                "address": choose_by_status(
                    F.col("known_user.address"), F.col("first_user.address")
                ),
                "status": choose_by_status(
                    F.lit("immediate"), F.lit("waited")
                ).otherwise("expired"),
                "wait_micros": choose_by_status(F.lit(0), wait_micros),
            }
        )
        .drop("known_user", "first_user")
    )
