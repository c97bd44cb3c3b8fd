"""Exact frequent itemset mining by pattern growth, one itemset size per pass.

A `prefix, rest, baskets` row counts the baskets that contain the items in `prefix`, followed in
sorted order by the items in `rest`. Only frequent prefixes are extended, so the cost scales with
the number of results rather than the number of subsets of a basket.

MLlib's `FPGrowth` does the same with an in-memory tree per task, but a single basket of a thousand
items causes a stack overflow.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.operators.skew import semi_join, skew_join

LARGE_BASKET_THRESHOLD = 32


def _extend_prefixes(
    prefixes: DataFrame, frequent: DataFrame | None = None
) -> DataFrame:
    """Extend `prefix` with each item of `rest` in turn, summing the counts of identical rows.

    If `frequent` is given, keep only the `prefix, item` pairs it contains.
    """
    extensions = prefixes.select("*", F.posexplode("rest").alias("index", "item"))
    extensions = extensions.filter(F.col("index") + 1 < F.size("rest"))
    if frequent is not None:
        extensions = semi_join(extensions, frequent.select("prefix", "item"))
    return extensions.groupBy(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
    ).agg(F.sum("baskets").alias("baskets"))


def _count_support(prefixes: DataFrame) -> DataFrame:
    """Count the baskets that contain each `prefix` extended by one `item`."""
    items = prefixes.select("prefix", F.explode("rest").alias("item"), "baskets")
    return items.groupBy("prefix", "item").agg(F.sum("baskets").alias("baskets"))


def prune_infrequent_items(baskets: DataFrame, min_support: int) -> DataFrame:
    """Drop items in fewer than `min_support` multi-item baskets, then drop single-item baskets."""
    has_pair = F.size("items") > 1
    exploded = baskets.filter(has_pair).select(
        "basket", F.explode("items").alias("item")
    )
    frequent = (
        exploded.groupBy("item")
        .count()
        .filter(F.col("count") >= min_support)
        .select("item")
    )
    pruned = semi_join(exploded, storage.materialize(frequent, "frequent-items"))
    items = F.sort_array(F.collect_list("item")).alias("items")
    return storage.materialize(
        pruned.groupBy("basket").agg(items).filter(has_pair), "baskets"
    )


def _basket_size_cutoff(baskets: DataFrame, min_support: int) -> int:
    """Return a size that fewer than `min_support` baskets exceed."""
    sizes = baskets.groupBy(F.size("items").alias("size")).count()
    cumulative_count = 0
    for size, count in sorted(
        sizes.filter(sizes.size > LARGE_BASKET_THRESHOLD).collect()
    )[::-1]:
        cumulative_count += count
        if cumulative_count >= min_support:
            return size
    return LARGE_BASKET_THRESHOLD


def _initial_prefixes(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return the single-item prefix rows, without enumerating all item pairs in large baskets.

    There are too few large baskets for a pair to reach `min_support` in them alone. They only need
    checking for pairs from regular baskets that could reach it once large baskets are counted.
    """
    is_large = F.size("items") > _basket_size_cutoff(baskets, min_support)
    regular_baskets = baskets.filter(~is_large).select(
        F.slice("items", 1, 0), "items", F.lit(1)
    )
    prefixes = _extend_prefixes(regular_baskets.toDF("prefix", "rest", "baskets"))
    large_basket_items = baskets.filter(is_large).select(
        "basket", F.explode("items").alias("item")
    )
    num_large = baskets.filter(is_large).count()
    if not num_large:
        return prefixes
    prefixes = storage.materialize(prefixes, "itemset-rows")
    large_basket_prefixes = large_basket_items.select(
        "basket", F.array("item").alias("prefix")
    )
    candidates = (
        _count_support(prefixes)
        .filter(F.col("baskets") + num_large >= min_support)
        .drop("baskets")
    )
    large_basket_matches = (
        skew_join(large_basket_prefixes, candidates, ["prefix"])
        .join(large_basket_items, ["basket", "item"], "left_semi")
        .groupBy("basket", "prefix")
        .agg(
            F.sort_array(F.collect_list("item")).alias("rest"),
            F.lit(1).alias("baskets"),
        )
    )
    return prefixes.unionByName(large_basket_matches.drop("basket"))


def frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Find the itemsets of two or more items that occur in at least `min_support` baskets.

    The input has one row per `basket` with its distinct, sorted `items`. The result has each
    itemset's sorted `items` and its support count in `baskets`.
    """
    is_frequent = F.col("baskets") >= min_support
    checkpoint = storage.IterationCheckpoint(baskets.sparkSession, "itemset-rows")
    results = []
    prefixes = _initial_prefixes(
        prune_infrequent_items(baskets, min_support), min_support
    )
    while True:
        prefixes = checkpoint.advance(prefixes)
        frequent = storage.materialize(
            _count_support(prefixes).filter(is_frequent), "itemsets"
        )
        results.append(frequent)
        if frequent.isEmpty():
            items = F.array_append("prefix", F.col("item")).alias("items")
            return reduce(DataFrame.union, results).select(items, "baskets")
        prefixes = _extend_prefixes(prefixes, frequent)
