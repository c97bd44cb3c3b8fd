"""Jobs that measure late-arriving purchases and their impact, and remove duplicates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import micros_between, utc_date
from tillflow.operators.lateness import count_dropped_by_delay, with_watermark
from tillflow.operators.quantiles import exact_percentiles
from tillflow.plans.timing.windows import BUYER_WINDOW
from tillflow.sources.tables import read_table, stream_table
from tillflow.streaming.backlog import BY_SEQ
from tillflow.streaming.job import Job, make_write_step
from tillflow.streaming.resends import DeduplicatingPurchaseSink

CANDIDATE_DELAY_SECONDS = (0, 2, 20, 60, 600, 3_600, 86_400)
DELAY_PERCENTILES = {
    "p50_micros": 50,
    "p95_micros": 95,
    "p99_micros": 99,
    "max_micros": 100,
}


def late_purchases(
    spark: SparkSession, data_dir: str, size: timedelta = BUYER_WINDOW
) -> DataFrame:
    """Return the purchases that two-second windows drop with a watermark delay of zero."""
    late = with_watermark(read_table(spark, data_dir, "purchases"), size).filter(
        "is_late"
    )
    return late.select("seq", "uid", "event_time", "window_end", "watermark")


def lateness_tradeoff(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Report the purchase count and revenue that each candidate watermark delay would drop."""
    return count_dropped_by_delay(
        read_table(spark, data_dir, "purchases"), BUYER_WINDOW, delays
    )


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily percentiles of the delay between event time and arrival time."""
    purchases = read_table(spark, data_dir, "purchases").filter(
        F.isnotnull("event_time")
    )
    delays = purchases.select(
        utc_date(F.col("arrived_at")).alias("arrival_date"),
        micros_between(F.col("event_time"), F.col("arrived_at")).alias("delay"),
    )
    report = exact_percentiles(delays, "arrival_date", "delay", DELAY_PERCENTILES)
    return report.withColumnRenamed("count", "purchases")


def drop_resent_purchases(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Deduplicate purchases, keeping the first delivery no matter how late duplicates arrive."""
    job = job or Job.one_off(spark)
    dedup_sink = DeduplicatingPurchaseSink(spark, job.output_path("purchases"))
    job.run(
        stream_table(spark, data_dir, "purchases"), make_write_step(dedup_sink), BY_SEQ
    )
    return dedup_sink.table.read().drop("sale_date")
