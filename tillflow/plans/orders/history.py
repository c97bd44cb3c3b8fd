"""Build transport orders from the stored users and purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.functions.times import utc_date
from tillflow.operators.messages import with_message_text
from tillflow.operators.pairing import (
    build_all_orders,
    arrivals,
    first_pair_orders,
    join_first_pair,
    has_pair,
    enrich_purchases_with_user,
    with_first_pair,
)
from tillflow.plans.ingest.topics import publish_records
from tillflow.records import ORDER, PURCHASE
from tillflow.sources.tables import read_table
from tillflow.sources.topics import FolderTopic


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals(
        read_table(spark, data_dir, "users"), read_table(spark, data_dir, "purchases")
    )


def join_users_purchases(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Backfill an orders table with one row per (user record, purchase) pair in each account."""
    return storage.materialize(
        build_all_orders(_read_arrivals(spark, data_dir)), "orders", output_path
    )


def encode_transport_orders(
    spark: SparkSession,
    data_dir: str,
    rejects_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the backfilled orders as topic messages, rejecting those that can't be encoded."""
    topic = FolderTopic(spark, storage.new_work_folder(spark, "topics"), ORDER.topic)
    publish_records(
        join_users_purchases(spark, data_dir), ORDER, topic, rejects_path, strict
    )
    return with_message_text(topic.read()).select("message")


def cogroup_first_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the orders emitted by the first-pair strategy, each with its triggering event."""
    orders = first_pair_orders(join_first_pair(_read_arrivals(spark, data_dir)))
    side = (
        F.when(F.col("is_purchase"), "purchase").otherwise("user").alias("trigger_side")
    )
    return orders.select(side, "trigger_seq", "uid", "address", "product", "created_at")


def pairing_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first-pair strategy's orders with the actual purchases for each account."""
    is_purchase = F.col("is_purchase")
    shipped_product = F.col("first_purchase.product")
    is_missed = is_purchase & ~F.col("product").eqNullSafe(shipped_product)
    return (
        with_first_pair(_read_arrivals(spark, data_dir))
        .groupBy("uid")
        .agg(
            (F.count_if(is_purchase) * F.count_if(~is_purchase)).alias(
                "intended_orders"
            ),
            F.count_if(has_pair()).alias("emitted_orders"),
            F.max(shipped_product).alias("shipped_product"),
            F.count_if(is_missed).alias("missed_purchases"),
        )
        .filter(F.col("intended_orders") > 0)
    )


def surplus_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with more orders than distinct purchases, and break down the excess by cause.

    Every purchase row, including duplicates, joins with every user record of its account. `orders`
    is therefore the sum of distinct `purchases`, `from_resends` (duplicates) and
    `from_user_records` (records after the first). Both sides are pre-aggregated per account to
    avoid join fan-out.
    """
    users = read_table(spark, data_dir, "users")
    user_counts = users.groupBy(F.col("id").alias("uid")).agg(
        F.count("*").alias("records")
    )
    purchase_counts = (
        read_table(spark, data_dir, "purchases")
        .groupBy(*PURCHASE.fields)
        .agg(F.count("*").alias("deliveries"))
        .groupBy("uid")
        .agg(F.count("*").alias("purchases"), F.sum("deliveries").alias("deliveries"))
    )
    deliveries = F.col("deliveries")
    return (
        purchase_counts.join(user_counts, "uid")
        .select(
            "uid",
            "purchases",
            (deliveries * F.col("records")).alias("orders"),
            (deliveries - F.col("purchases")).alias("from_resends"),
            (deliveries * (F.col("records") - 1)).alias("from_user_records"),
        )
        .filter(F.col("orders") > F.col("purchases"))
    )


def delivery_manifests(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Group purchases into parcels by day, buyer and the buyer's address as of arrival time."""
    parcels = (
        enrich_purchases_with_user(_read_arrivals(spark, data_dir))
        .withColumn("address", F.col("known_user.address"))
        .filter(F.isnotnull("product") & (F.col("address") != ""))
        .groupBy(utc_date(F.col("arrived_at")).alias("ship_date"), "uid", "address")
        .agg(
            F.count("*").alias("item_count"),
            # Partial aggregation deduplicates, so the set scales with catalogue size, not sales.
            F.sort_array(F.collect_set("product")).alias("products"),
        )
    )
    return storage.materialize(
        parcels, "manifests", output_path, partition_by="ship_date"
    )
