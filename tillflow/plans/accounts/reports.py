"""Reports that join accounts with their purchases.

Each report aggregates purchases per account before joining to limit skew from high-volume accounts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.functions.text import ascii_lower, trimmed
from tillflow.functions.times import week_start_date, utc_date
from tillflow.operators.components import connected_components, build_edges
from tillflow.operators.skew import lookup_join
from tillflow.operators.spend import with_amount
from tillflow.sources.tables import read_table


def _read_users_and_purchases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    users = read_table(spark, data_dir, "users").withColumnRenamed("id", "uid")
    return users, read_table(spark, data_dir, "purchases")


def _normalise(text: str) -> Column:
    """Trim the named column, lowercase its ASCII letters and convert empty strings to null."""
    return F.nullif(ascii_lower(trimmed(F.col(text))), F.lit(""))


def one_sided_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts with no orders: users without purchases and buyers without a user record."""
    users, purchases = _read_users_and_purchases(spark, data_dir)
    side = F.when(F.col("purchases") == 0, "user_only").when(
        F.col("purchases") == F.col("records"), "purchase_only"
    )
    return (
        users.select("uid", "arrived_at", F.lit(False).alias("is_purchase"))
        .union(purchases.select("uid", "arrived_at", F.lit(True)))
        .filter(F.isnotnull("uid"))
        .groupBy("uid")
        .agg(
            F.count_if("is_purchase").alias("purchases"),
            F.count("*").alias("records"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        .select("uid", side.alias("side"), "records", "first_arrived_at")
        .filter(F.isnotnull("side"))
    )


def invoice_address_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers with invoice addresses that match none of their known delivery addresses."""
    users, purchases = _read_users_and_purchases(spark, data_dir)
    is_unknown = ~F.col("is_known")
    return (
        users.select("uid", "address", F.lit(True).alias("is_known"))
        .union(purchases.select("uid", "invoice_address", F.lit(False)))
        .groupBy("uid", _normalise("address").alias("address"))
        .agg(
            F.max("is_known").alias("is_known"),
            F.count_if(is_unknown).alias("purchases"),
        )
        .dropna()
        .groupBy("uid")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum(F.when(is_unknown, F.col("purchases"))).alias("mismatches"),
            F.count_if(is_unknown).alias("other_addresses"),
            F.max("is_known").alias("is_known"),
        )
        .filter(F.col("is_known") & (F.col("mismatches") > 0))
        .drop("is_known")
    )


def weekly_buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly buyer counts and revenue for each cohort, defined by sign-up week."""
    users, purchases = _read_users_and_purchases(spark, data_dir)
    cohorts = (
        users.filter(F.isnotnull("uid"))
        .groupBy("uid")
        .agg(week_start_date(utc_date(F.min("arrived_at"))).alias("cohort_week"))
    )
    weekly_revenue = (
        with_amount(purchases.filter(F.isnotnull("event_time")))
        .groupBy("uid", week_start_date(utc_date(F.col("event_time"))).alias("week"))
        .agg(F.sum("amount").alias("revenue"))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    return (
        weekly_revenue.join(cohorts, "uid")
        .groupBy("cohort_week", week_no)
        .agg(
            F.count("*").alias("buyers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        )
        .join(
            cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size")),
            "cohort_week",
        )
        .select("cohort_week", "week_no", "cohort_size", "buyers", "revenue")
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared credit cards or emails."""
    users, purchases = _read_users_and_purchases(spark, data_dir)
    identifiers = (
        users.select("uid", _normalise("email").alias("email"))
        .unionByName(purchases.select("uid", "credit_card"), allowMissingColumns=True)
        .filter(F.isnotnull("uid"))
    )
    identifiers = storage.materialize(identifiers.distinct(), "account-traits")
    link_columns = ["email", "credit_card"]
    edges = build_edges(
        identifiers.dropna("all", subset=link_columns), "uid", link_columns
    )
    components = connected_components(edges).toDF("uid", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        identifiers.select("uid")
        .distinct()
        .join(lookup_join(components, group_sizes, ["group_id"]), "uid", "left")
        .select("uid", F.coalesce("group_id", "uid").alias("group_id"), "group_size")
        .fillna({"group_size": 1})
    )
