"""Buyer forecasting, scoring, recommendations and segmentation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import utc_date
from tillflow.models.forecast import forecast_last_blocks
from tillflow.models.recommend import recommend
from tillflow.models.repeat_buyers import score_buyers
from tillflow.models.segments import segment_buyers
from tillflow.sources.tables import read_table

# Models train on data before this UTC date; the rest is held out for evaluation.
CUTOFF = date(2024, 2, 19)
RETURN_HORIZON = timedelta(days=14)
NUM_RECOMMENDATIONS = 5
NUM_SEGMENTS = 4


def next_block_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each buyer's latest complete block of ten purchases and predict its mean price."""
    return forecast_last_blocks(read_table(spark, data_dir, "purchases"))


def repeat_buyer_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each buyer's likelihood of a repeat purchase within 14 days and the actual outcome."""
    return score_buyers(
        read_table(spark, data_dir, "purchases"), cutoff, RETURN_HORIZON
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five new products to each buyer, based on purchases before the cutoff."""
    purchases = read_table(spark, data_dir, "purchases")
    return recommend(
        purchases.filter(utc_date(F.col("event_time")) < cutoff), NUM_RECOMMENDATIONS
    )


def spend_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster buyers into segments (four by default) by purchase frequency and spend."""
    return segment_buyers(read_table(spark, data_dir, "purchases"), segments)
