"""Deduplication of redelivered purchases across batches and loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import utc_date
from tillflow.operators.resends import deduplicate_purchases
from tillflow.sinks.keyed import LogTable
from tillflow.sources.tables import SCHEMAS

MAX_PUSHDOWN_DAYS = 1_000


def _sale_date() -> Column:
    return utc_date(F.col("event_time")).alias("sale_date")


def sale_date_filter(purchases_df: DataFrame) -> Column:
    """Return a `sale_date` filter matching at least the dates in `purchases_df`, including null.

    The dates are listed for predicate pushdown. Above `MAX_PUSHDOWN_DAYS` dates, all rows match.
    """
    days = (
        purchases_df.select(F.unix_date(_sale_date()))
        .distinct()
        .take(MAX_PUSHDOWN_DAYS + 1)
    )
    if len(days) > MAX_PUSHDOWN_DAYS:
        return F.lit(True)
    dates = [F.date_from_unix_date(F.lit(day)) for (day,) in days if day is not None]
    matches_date = F.col("sale_date").isin(dates)
    return (
        matches_date | F.isnull("sale_date") if len(dates) < len(days) else matches_date
    )


class DeduplicatingPurchaseSink:
    """A sink that stores the first delivery of every purchase, with its `sale_date`.

    The output table also serves as the deduplication state. A duplicate has the same `sale_date` as
    the original, so however late it arrives, only the stored rows of that date have to be compared.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = LogTable(spark, path, f"{SCHEMAS['purchases']}, sale_date date")

    def write(self, df: DataFrame, write_id: str) -> None:
        is_first_write = self.table.is_new(before=write_id)
        stored_df = (
            None
            if is_first_write
            else self.table.read(before=write_id).filter(sale_date_filter(df))
        )
        new_df = deduplicate_purchases(df, stored_df).select("*", _sale_date())
        self.table.write(new_df.sortWithinPartitions("sale_date"), write_id)
