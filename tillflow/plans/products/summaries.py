"""Product summaries: distinct buyers, price quantiles and frequent itemsets."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.functions.times import week_start_date, utc_date, window_start
from tillflow.operators.itemsets import frequent_itemsets
from tillflow.operators.spend import with_amount
from tillflow.plans.timing.windows import BUYER_WINDOW
from tillflow.sources.tables import read_table

# An HLL sketch has at most 2**14 registers, which gives a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

MIN_SUPPORT_COUNT = 2
MIN_SUPPORT_DENOMINATOR = 20_000


def _drop_incomplete_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.select("uid", "product", "event_time").dropna()


def daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Return the purchase count and an HLL `sketch` of buyers per `sale_date` and product."""
    sketch = F.hll_sketch_agg("uid", SKETCH_PRECISION).alias("sketch")
    return (
        _drop_incomplete_purchases(purchases)
        .groupBy(utc_date(F.col("event_time")).alias("sale_date"), "product")
        .agg(F.count("*").alias("purchases"), sketch)
    )


def estimate_buyers_per_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct buyers per product and `period`, an expression over `sale_date`.

    The estimate of an unmerged sketch depends on row order. Unioning the sketch with itself
    discards that estimate, so the result depends only on the set of buyers.
    """
    merged = F.hll_union_agg("sketch")
    buyers = F.hll_sketch_estimate(F.hll_union(merged, merged)).alias("buyers")
    return sketches.groupBy(period, "product").agg(
        F.sum("purchases").alias("purchases"), buyers
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Materialize daily buyer sketches per product and estimate weekly distinct buyers."""
    sketches = daily_buyer_sketches(read_table(spark, data_dir, "purchases"))
    stored = storage.materialize(sketches, "buyer-sketches", output_path)
    return estimate_buyers_per_period(
        stored, week_start_date(F.col("sale_date")).alias("week_start")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 price of each product."""
    prices = with_amount(read_table(spark, data_dir, "purchases")).select(
        "product", "amount"
    )
    quantiles = F.percentile_approx(
        "amount", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(PRICE_QUANTILES)
    )
    return (
        prices.dropna()
        .groupBy("product")
        .agg(F.count("*").alias("purchases"), *quantile_cols)
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Find frequent itemsets, where a basket is a buyer's products in one two-second window.

    An itemset is frequent if it appears in at least two baskets and its support is at least
    `1 / support_denominator`.
    """
    basket_key = F.struct(
        "uid", window_start(F.col("event_time"), BUYER_WINDOW).alias("start")
    )
    basket_items = (
        _drop_incomplete_purchases(read_table(spark, data_dir, "purchases"))
        .groupBy(basket_key.alias("basket"))
        .agg(F.sort_array(F.collect_set("product")).alias("items"))
    )
    baskets = storage.materialize(basket_items, "baskets")
    min_count = max(MIN_SUPPORT_COUNT, math.ceil(baskets.count() / support_denominator))
    return frequent_itemsets(baskets, min_count).select(
        F.col("items").alias("products"), F.size("items").alias("set_size"), "baskets"
    )
