"""Check that partitioned scans and salted joins preserve results and distribute hot keys."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, setting, force_skew_handling
from tillflow.operators import ordered, skew
from tillflow.operators.itemsets import frequent_itemsets, prune_infrequent_items
from tillflow.operators.lines import explode_crossed_thresholds
from tillflow.operators.skew import lookup_join, skew_join


def aggregate_or_none(aggregate, values):
    non_null = [value for value in values if value is not None]
    return aggregate(non_null) if non_null else None


def max_partition_fraction(df) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    sizes = Counter(partition_ids.to_pylist())
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def many_tasks(spark):
    with (
        setting(spark, "spark.sql.shuffle.partitions", "32"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        force_skew_handling(spark),
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a contiguous third of the rows share key 0 and one timestamp."""
    is_hot = F.col("id").between(10_000, 19_999)
    key = F.when(is_hot, 0).otherwise(F.col("id") % 997 + 1)
    time = F.timestamp_seconds(F.when(is_hot, 10_000).otherwise(F.col("id")))
    return spark.range(30_000).select("id", key.alias("key"), time.alias("time"))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "b", "", None]), st.none() | st.integers(-9, 9)
        ),
        min_size=8,
        max_size=60,
    )
)
def test_scan_aggregates_match_python_reference(spark, pairs):
    rows = [(seq, key, value) for seq, (key, value) in enumerate(pairs, -5)]
    value = F.col("value")
    with force_skew_handling(spark):
        scanned_df = ordered.scan(
            spark.createDataFrame(rows[::-1], "seq bigint, key string, value bigint"),
            ["key"],
            ["seq"],
            count=ordered.running_count(),
            total=ordered.running_sum(value),
            least=ordered.running_min(value),
            before=ordered.preceding_max(value),
            overall=ordered.overall_sum(value),
        )

    def build_expected_row(seq, key, value):
        preceding = [v for s, k, v in rows if k == key and s < seq]
        running = [*preceding, value]
        overall = [v for _, k, v in rows if k == key]
        aggregates = (
            aggregate_or_none(sum, running),
            aggregate_or_none(min, running),
            aggregate_or_none(max, preceding),
        )
        return (
            seq,
            key,
            value,
            len(running),
            *aggregates,
            aggregate_or_none(sum, overall),
        )

    assert collect_sorted_rows(scanned_df) == [build_expected_row(*row) for row in rows]


@pytest.mark.parametrize("keys", [["key"], []], ids=["hot key", "no key"])
def test_scan_distributes_largest_group_across_partitions(skewed, many_tasks, keys):
    numbered_df = ordered.scan(
        skewed, keys, ["time", "id"], number=ordered.running_count()
    )
    assert max_partition_fraction(numbered_df) < 0.12
    first_row_number = 1 if keys else 10_001
    assert collect_sorted_rows(
        numbered_df.filter("key = 0").select("id", "number")
    ) == [(10_000 + index, first_row_number + index) for index in range(10_000)]


def test_scan_handles_many_partition_boundaries(spark):
    df = spark.range(60_000).withColumn("key", F.col("id") % 300)
    with force_skew_handling(spark), setting(
        spark, "spark.sql.shuffle.partitions", "4000"
    ):
        key_order = ordered.KeyOrder.measure(df, ["key"], ["id"])
    assert len(key_order.cuts) > 10_000
    passes = {"n": ordered.running_count()}, {"total": ordered.running_sum(F.col("n"))}
    is_correct = "n = id div 300 + 1 and total = n * (n + 1) div 2"
    assert key_order.scan(df, *passes).filter(is_correct).count() == 60_000


def test_scan_without_hot_keys_uses_single_window(spark):
    df = spark.range(50_000).withColumn("key", F.col("id") % 5_000)
    assert ordered.KeyOrder.measure(df, ["key"], ["id"]).cuts == []


def test_joins_distribute_hot_key_on_either_side(spark, skewed, many_tasks):
    lookup_df = (
        spark.range(998).toDF("key").withColumn("name", F.col("key").cast("string"))
    )
    for joined_df in (
        lookup_join(skewed, lookup_df, ["key"]),
        skew_join(skewed, lookup_df, ["key"]),
        skew_join(lookup_df, skewed, ["key"]),
    ):
        assert joined_df.count() == 30_000
        assert max_partition_fraction(joined_df) < 0.12


def test_salted_joins_match_unsalted_joins(spark):
    rng = random.Random(0)
    keys = [1] * 6 + [2, 3, None]
    left_df, right_df = (
        spark.createDataFrame([(rng.choice(keys), n % 20) for n in range(size)], schema)
        for size, schema in [(70, "key int, a int"), (30, "key int, b int")]
    )
    lookup_df = spark.createDataFrame([(1, "one"), (4, "four")], "key int, name string")
    with force_skew_handling(spark):
        assert collect_sorted_rows(
            skew_join(left_df, right_df, ["key"])
        ) == collect_sorted_rows(left_df.join(right_df, "key"))
        joined_df = lookup_join(left_df, lookup_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("broadcast_limit", [0, skew.MAX_BROADCAST_KEY_BYTES])
def test_semi_join_result_is_independent_of_broadcast_limit(
    spark, skewed, many_tasks, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEY_BYTES", broadcast_limit)
    keys_df = spark.createDataFrame([(0,), (0,), (5,), (None,)], "key bigint")
    assert collect_sorted_rows(skew.semi_join(skewed, keys_df)) == collect_sorted_rows(
        skewed.filter("key in (0, 5)")
    )
    assert skew.semi_join(skewed, keys_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "keys",
    [
        ["id - 500 AS number"],
        ["timestamp_seconds(id % 100) AS time", "string(id DIV 100) AS text"],
        ["array(string(id)) AS items"],
    ],
)
def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark, keys):
    df, keys_df = (spark.range(count).selectExpr(*keys) for count in (20_000, 1_000))
    candidates = set(
        map(str, collect_sorted_rows(skew.bitmap_prefilter(df, keys_df, words=1_024)))
    )
    assert candidates >= set(map(str, collect_sorted_rows(keys_df)))
    assert len(candidates) < 1_500


def test_bitmap_prefilter_matches_narrower_integer_keys(spark):
    keys_df = spark.range(100).select(F.col("id").cast("int"))
    assert skew.bitmap_prefilter(spark.range(100), keys_df).count() == 100


def test_large_count_is_exploded_across_partitions(spark, many_tasks):
    counters_df = spark.createDataFrame(
        [(600_000, 600_007)], "added bigint, total bigint"
    )
    thresholds_df = explode_crossed_thresholds(counters_df, 5).select("reached")
    assert collect_sorted_rows(thresholds_df) == [
        (count,) for count in range(10, 600_006, 5)
    ]
    assert max_partition_fraction(thresholds_df) < 0.12


def test_infrequent_items_are_pruned_before_pairing(spark):
    items_expr = "sequence(3000 * id, 3000 * id + 2999) || array(7000L, 7001L)"
    baskets_df = spark.range(2).selectExpr("id AS basket", f"{items_expr} AS items")
    assert collect_sorted_rows(prune_infrequent_items(baskets_df, 2)) == [
        (0, [7000, 7001]),
        (1, [7000, 7001]),
    ]
    assert collect_sorted_rows(frequent_itemsets(baskets_df, 2)) == [([7000, 7001], 2)]
