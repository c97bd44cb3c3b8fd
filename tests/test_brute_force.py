"""Check queries that have no SQL reference against plain Python. Cards and emails are synthetic."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    timestamp_at,
    append_rows,
    collect_sorted_rows,
    force_skew_handling,
)
from tillflow.operators.components import connected_components
from tillflow.operators.itemsets import frequent_itemsets
from tillflow.plans.accounts.reports import linked_accounts
from tillflow.plans.products.revenue import DailyRevenue
from tillflow.plans.products.summaries import (
    approx_distinct_buyers,
    approx_price_quantiles,
    estimate_buyers_per_period,
    daily_buyer_sketches,
    frequent_product_sets,
)
from tillflow.plans.text.counts import SKETCH_LINES, approx_frequent_lines
from tillflow.sources.tables import read_table


def non_null_purchases(purchases: list[dict]) -> list[tuple]:
    rows = ((row["uid"], row["product"], row["event_time"]) for row in purchases)
    return [row for row in rows if None not in row]


def components(groups) -> dict[int, set[int]]:
    component_by_node: dict[int, set[int]] = {}
    for group in groups:
        members = set(group).union(*(component_by_node.get(node, ()) for node in group))
        component_by_node.update(dict.fromkeys(members, members))
    return component_by_node


def test_linked_accounts(spark, tmp_path):
    emails = [
        (1, " A@x.test\t"),
        (-2, "a@x.test"),
        (3, "É@x.test"),
        (4, "é@x.test"),
        (5, " "),
    ]
    emails += [
        (6, ""),
        (6, None),
        (None, "b@x.test"),
        (7, "b@x.test"),
        (1, "5"),
        (1, "5"),
    ]
    cards = [
        (1, 10),
        (8, 10),
        (8, 11),
        (2**63 - 1, 11),
        (9, None),
        (4, None),
        (3, 5),
        (None, 5),
    ]
    append_rows(
        tmp_path, "users", ({"id": uid, "email": email} for uid, email in emails)
    )
    append_rows(
        tmp_path,
        "purchases",
        ({"uid": uid, "credit_card": card} for uid, card in cards),
    )
    linked = [(uid, -2, 4) for uid in (-2, 1, 8, 2**63 - 1)]
    singletons = [(uid, uid, 1) for uid in (3, 4, 5, 6, 7, 9)]
    assert collect_sorted_rows(linked_accounts(spark, str(tmp_path))) == sorted(
        linked + singletons
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(120), 120)
    pairs = [
        *zip(chain, chain[1:]),
        *((250, node) for node in range(200, 300) if node != 250),
    ]
    pairs += [tuple(rng.sample(range(-150, 0), 2)) for _ in range(80)]
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "high long, low long"
    )
    with force_skew_handling(spark):
        actual = collect_sorted_rows(connected_components(edges_df))
    assert actual == sorted(
        (node, min(group)) for node, group in components(pairs).items()
    )


@pytest.mark.parametrize("one_basket_in", [20_000, 70, 1])
def test_frequent_product_sets(spark, tmp_path, one_basket_in):
    rng = random.Random(0)
    purchases = awkward.generate_tables()["purchases"] + [
        {
            "uid": 7,
            "product": rng.choice(awkward.PRODUCTS),
            "event_time": timestamp_at(rng.randrange(300)),
        }
        for _ in range(600)
    ]
    append_rows(tmp_path, "purchases", purchases)
    baskets = defaultdict(set)
    for uid, product, time in non_null_purchases(purchases):
        baskets[uid, (time - timestamp_at(0)) // timedelta(seconds=2)].add(product)
    counts = Counter(
        products
        for basket in baskets.values()
        for size in range(2, len(basket) + 1)
        for products in combinations(sorted(basket), size)
    )
    min_support = max(2, math.ceil(len(baskets) / one_basket_in))
    expected = [
        (list(items), len(items), n) for items, n in counts.items() if n >= min_support
    ]
    assert bool(expected) == (one_basket_in > 1)
    assert collect_sorted_rows(
        frequent_product_sets(spark, str(tmp_path), one_basket_in)
    ) == sorted(expected)


@pytest.mark.parametrize("needed", [2, 3, 4])
def test_itemset_counts_are_exact_for_large_baskets(spark, needed):
    rng = random.Random(0)
    small_baskets = [set(rng.sample(range(12), 3)) for _ in range(25)]
    large_baskets = [
        {0, 1, 2, 3, 20, 21, *range(100, 30_000)},
        {1, 2, 5, 20, 21, *range(-300, 0)},
    ]
    baskets = [*small_baskets, *large_baskets, {2, 3, 5, 20, 21, *range(30, 80)}]
    shared_items = [*range(12), 20, 21]
    candidates = (
        items for size in range(2, 7) for items in combinations(shared_items, size)
    )
    counts = (
        (list(items), sum(b.issuperset(items) for b in baskets)) for items in candidates
    )
    baskets_df = spark.createDataFrame(
        enumerate(map(sorted, baskets)), "basket int, items array<int>"
    )
    assert collect_sorted_rows(frequent_itemsets(baskets_df, needed)) == sorted(
        c for c in counts if c[1] >= needed
    )


def test_approx_distinct_buyers(spark, tmp_path):
    rng = random.Random(0)
    purchases = awkward.generate_tables()["purchases"] + [
        {
            "uid": rng.randrange(30_000),
            "product": "hit",
            "event_time": timestamp_at(rng.randrange(10**6)),
        }
        for _ in range(80_000)
    ]
    append_rows(tmp_path, "purchases", purchases)
    buyers = defaultdict(list)
    for uid, product, time in non_null_purchases(purchases):
        buyers[time.date() - timedelta(days=time.weekday()), product].append(uid)
    estimates = collect_sorted_rows(approx_distinct_buyers(spark, str(tmp_path)))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(buyers[key])) for key in buyers
    )
    for week, product, _, estimate in estimates:
        assert estimate == pytest.approx(len(set(buyers[week, product])), rel=0.03)


@pytest.mark.parametrize("buyers", [1_500, 4_500, 54_000])
def test_buyer_estimates_are_independent_of_duplicates_order_and_partitioning(
    spark, buyers
):
    purchases_df = spark.range(buyers, numPartitions=1).select(
        F.col("id").alias("uid"),
        F.lit("hit").alias("product"),
        F.lit(timestamp_at(0)).alias("event_time"),
    )
    reversed_df = purchases_df.sortWithinPartitions(F.desc("uid"))
    variants = [
        purchases_df,
        purchases_df.union(purchases_df),
        reversed_df,
        purchases_df.repartition(7),
    ]
    reports = (
        estimate_buyers_per_period(daily_buyer_sketches(df), F.lit("all"))
        for df in variants
    )
    assert len({report.first().buyers for report in reports}) == 1


def test_approx_price_quantiles(spark, tmp_path):
    rng = random.Random(0)
    sizes = {"hit": 60_000, "": 700, "pair": 2, "single": 1}
    amounts = {
        name: sorted(rng.gauss(5, 9) for _ in range(size))
        for name, size in sizes.items()
    }
    rows = [
        {"product": name, "price": f"${value!r}"}
        for name in sizes
        for value in amounts[name]
    ]
    rows += [{"product": None, "price": "$1"}, {"product": "unpriced", "price": "NaN"}]
    rng.shuffle(rows)
    for part in range(4):
        append_rows(tmp_path, "purchases", rows[part::4])
    quantiles = collect_sorted_rows(approx_price_quantiles(spark, str(tmp_path)))
    assert {row[0]: row[1] for row in quantiles} == sizes
    for name, count, *estimates in quantiles:
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank = amounts[name].index(estimate) + 1
            assert abs(rank - probability * count) <= 0.001 * count + 1


def test_approx_frequent_lines_beyond_sketch_capacity(spark, job, tmp_path):
    total = 20 * SKETCH_LINES
    frequencies = {"hot": 0.33, "": 0.005, "😀": 0.005, "nearly": 0.0029}
    lines = [
        line
        for line, frequency in frequencies.items()
        for _ in range(int(frequency * total))
    ]
    lines += [f"rare {number}" for number in range(total - len(lines))]
    random.Random(0).shuffle(lines)
    for batch in (lines[:1_000], lines[1_000:120_000], lines[120_000:]):
        append_rows(tmp_path, "name_lines", ({"line": line} for line in batch))
        report = dict(
            collect_sorted_rows(approx_frequent_lines(spark, str(tmp_path), job))
        )
    assert report.keys() == {"hot", "", "😀"}
    assert all(
        abs(report[line] - lines.count(line)) <= total / 1_000 for line in report
    )


def test_revenue_load_rewrites_only_changed_rows(spark, tmp_path):
    def make_purchase(seq: int, day: int, price: str) -> dict:
        return {
            "seq": seq,
            "price": price,
            "product": "lamp",
            "event_time": timestamp_at(day * 86_400),
        }

    def count_last_write_rows() -> int:
        return spark.read.parquet(str(max(tmp_path.glob("daily/revenue/0*")))).count()

    rows = [
        make_purchase(1, 0, "$1"),
        make_purchase(2, 1, "$2"),
        make_purchase(3, 0, "$1"),
        make_purchase(4, 0, "$3"),
    ]
    append_rows(tmp_path, "purchases", rows)
    purchases_df = read_table(spark, str(tmp_path), "purchases")
    revenue = DailyRevenue(spark, str(tmp_path / "daily"))
    for batch_filter, changed_rows in [
        ("seq <= 2", 2),
        ("seq > 2", 1),
        ("seq <= 2", 0),
    ]:
        revenue.apply(purchases_df.filter(batch_filter))
        assert count_last_write_rows() == changed_rows
    assert [row[2:] for row in collect_sorted_rows(revenue.table.read())] == [
        (2, 4.0, 2.0),
        (1, 2.0, 2.0),
    ]
