"""Batch jobs for prices, totals and block averages. Blocks are count windows ordered by `seq`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.operators.resends import deduplicate_purchases
from tillflow.operators.spend import (
    BLOCK_SIZE,
    measure_buyer_ordering,
    summarise_buyers,
    validate_prices,
    full_blocks,
    latest_averages,
    number_purchases,
)
from tillflow.operators.users import get_latest_records
from tillflow.sinks.base import new_write_id
from tillflow.sinks.jdbc import JdbcTable
from tillflow.sinks.keyed import KeyedTable
from tillflow.sinks.rejects import FailFastSink, filter_rejected
from tillflow.sources.tables import SCHEMAS, read_table


def normalize_prices(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse price strings into numeric amounts and flag missing or malformed values."""
    validated = validate_prices(read_table(spark, data_dir, "purchases"))
    if strict:
        FailFastSink().write(filter_rejected(validated), new_write_id())
    status = F.coalesce("reason", F.lit("ok")).alias("status")
    return validated.select("seq", "price", "amount", status)


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's running purchase count and total spend after every purchase."""
    numbered = number_purchases(read_table(spark, data_dir, "purchases"))
    return numbered.select("seq", "uid", "purchase_no", "total")


def count_window_average(
    spark: SparkSession, data_dir: str, size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each buyer's average price for every complete block of ten purchases."""
    numbered = number_purchases(read_table(spark, data_dir, "purchases"))
    return full_blocks(numbered, size=size).select(
        "uid", "window_no", "last_seq", "average"
    )


def latest_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's average price over their latest complete block of ten purchases."""
    return latest_averages(count_window_average(spark, data_dir))


def merge_averages(purchases: DataFrame, table: KeyedTable | JdbcTable) -> DataFrame:
    """Upsert each buyer's latest block average, and return the table with each row's `action`."""
    latest = latest_averages(full_blocks(number_purchases(purchases)))
    existing = table.read().select("uid", F.lit("updated").alias("action"))
    changes = storage.materialize(
        latest.join(existing, "uid", "left").fillna({"action": "inserted"}),
        "average-changes",
    )
    table.write(changes, new_write_id())
    return (
        table.read()
        .join(changes.drop("average"), "uid", "left")
        .fillna({"action": "kept"})
    )


def averages_upsert(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Upsert the latest averages into a copy of the averages table and report the changes."""
    path = output_path or storage.new_work_folder(spark, "averages")
    table = KeyedTable(spark, path, SCHEMAS["averages"], ["uid"])
    table.seed(read_table(spark, data_dir, "averages"))
    return merge_averages(read_table(spark, data_dir, "purchases"), table)


def averages_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw and deduplicated latest block average of each buyer with duplicates."""
    purchases = read_table(spark, data_dir, "purchases")
    ordering = measure_buyer_ordering(purchases)

    def summarise(df: DataFrame, label: str) -> DataFrame:
        return summarise_buyers(number_purchases(df, ordering)).select(
            "uid",
            F.col("purchases").alias(label),
            F.col("average").alias(f"{label}_average"),
        )

    return (
        summarise(purchases, "raw")
        .join(summarise(deduplicate_purchases(purchases), "clean"), "uid")
        .withColumn("resends", F.col("raw") - F.col("clean"))
        .filter((F.col("raw") >= BLOCK_SIZE) & (F.col("resends") > 0))
        .select("uid", "resends", "raw_average", "clean_average")
    )


def user_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's contact details, total spend and totals for their incomplete block."""
    users = read_table(spark, data_dir, "users").select("id", "seq", "email", "address")
    contacts = get_latest_records(users).select(
        F.col("id").alias("uid"), "email", "address"
    )
    spend = summarise_buyers(number_purchases(read_table(spark, data_dir, "purchases")))
    profiles = contacts.join(spend.drop("average"), "uid", "left")
    return profiles.fillna(0, ["purchases", "total", "pending", "pending_total"])
