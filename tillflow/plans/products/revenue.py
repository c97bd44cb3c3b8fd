"""Revenue per product, updated incrementally as purchases arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.functions.times import add_duration, window_start
from tillflow.operators.spend import with_amount
from tillflow.sinks.base import new_write_id
from tillflow.sinks.keyed import KeyedTable
from tillflow.sources.tables import read_table, stream_table
from tillflow.streaming.counts import add_to_stored_totals
from tillflow.streaming.job import Batch, Job
from tillflow.streaming.resends import DeduplicatingPurchaseSink, sale_date_filter

SLIDE = timedelta(minutes=15)
SLIDES_PER_WINDOW = 4


def _aggregate_sales(purchases: DataFrame, period_col: str) -> DataFrame:
    """Aggregate purchase count and revenue by `period_col` and product."""
    return (
        with_amount(purchases)
        .dropna(subset=[period_col, "product", "amount"])
        .groupBy(period_col, "product")
        .agg(F.count("*").alias("purchases"), F.sum("amount").alias("revenue"))
    )


def sliding_product_revenue(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Track revenue per product in one-hour arrival-time windows that slide every 15 minutes.

    Purchases are pre-aggregated into 15-minute buckets, so only the bucket totals are exploded
    into their four overlapping windows.
    """
    job = job or Job.one_off(spark)
    table = job.keyed_table(
        "revenue",
        "window_start timestamp, product string, purchases bigint, revenue double",
        ["window_start", "product"],
    )
    window_starts = [
        add_duration(F.col("quarter"), -i * SLIDE) for i in range(SLIDES_PER_WINDOW)
    ]

    def process_batch(batch: Batch) -> None:
        buckets = _aggregate_sales(batch.rows, "quarter")
        windows = buckets.withColumn(
            "window_start", F.explode(F.array(window_starts))
        ).drop("quarter")
        batch.emit(add_to_stored_totals(batch, table, windows), table)

    bucket_start = window_start(F.col("arrived_at"), SLIDE).alias("quarter")
    purchases = stream_table(spark, data_dir, "purchases", job.max_bytes)
    job.run(purchases.select(bucket_start, "product", "price"), process_batch)
    return table.read()


class DailyRevenue:
    """Revenue per day and product, maintained from incremental loads that may overlap.

    Each load recomputes the affected dates from the deduplicated purchases and upserts only the
    changed rows. Loads are therefore idempotent and safe to retry after a partial failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._purchases = DeduplicatingPurchaseSink(spark, f"{path}/purchases")
        self.table = KeyedTable(
            spark,
            f"{path}/revenue",
            "sale_date date, product string, purchases bigint, revenue double, average double",
            ["sale_date", "product"],
        )

    def apply(self, purchases: DataFrame) -> None:
        write_id = new_write_id()
        timestamped = purchases.filter(F.isnotnull("event_time"))
        self._purchases.write(timestamped, write_id)
        is_affected_date = sale_date_filter(timestamped)
        sales = _aggregate_sales(
            self._purchases.table.read().filter(is_affected_date), "sale_date"
        )
        existing = self.table.read().filter(is_affected_date)
        changed = sales.join(existing, [*self.table.keys, "purchases"], "left_anti")
        average = F.col("revenue") / F.col("purchases")
        self.table.write(changed.withColumn("average", average), write_id)


def daily_product_revenue(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    num_loads: int = 2,
) -> DataFrame:
    """Build the daily revenue table in incremental loads, deduplicating resent purchases."""
    revenue = DailyRevenue(
        spark, output_path or storage.new_work_folder(spark, "daily-revenue")
    )
    remaining = read_table(spark, data_dir, "purchases")
    for loads_left in range(num_loads, 1, -1):
        cutoff_seq = remaining.agg(
            F.percentile_approx("seq", 1 / loads_left, 100)
        ).first()[0]
        in_load = F.col("seq") <= F.lit(cutoff_seq)
        revenue.apply(remaining.filter(in_load))
        remaining = remaining.filter(~in_load)
    revenue.apply(remaining)
    return revenue.table.read()
