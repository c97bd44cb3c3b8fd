"""Check that the models beat simple baselines on held-out purchases without data leakage."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import awkward
from tests.support import (
    timestamp_at,
    append_rows,
    collect_sorted_rows,
    force_skew_handling,
)
from tillflow import storage
from tillflow.plans.learning.buyers import (
    CUTOFF,
    next_block_forecast,
    product_recommendations,
    repeat_buyer_scores,
    spend_segments,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def purchases() -> list[dict]:
    """Generate synthetic purchases with a per-buyer preference, price level, rate and churn day."""
    rng, rows = random.Random(0), []
    for uid in range(300):
        price_level = rng.gauss(3, 0.6)
        purchase_rate = rng.lognormvariate(0, 0.5)
        churn_day = rng.uniform(10, 90)
        day = rng.uniform(0, 10)
        while day < min(churn_day, 56):
            category = uid % 6 if rng.random() < 0.8 else rng.randrange(6)
            product = f"product {category}-{int(rng.expovariate(1 / 25))}"
            price = f"${rng.lognormvariate(price_level, 0.8):.2f}"
            time = timestamp_at(day * SECONDS_PER_DAY)
            rows.append(
                {"uid": uid, "product": product, "price": price, "event_time": time}
            )
            day += rng.expovariate(purchase_rate)
    rows.sort(key=lambda row: row["event_time"])
    return [{"seq": seq, **row} for seq, row in enumerate(rows)]


@pytest.fixture
def run_on(spark, tmp_path_factory):
    def run_query(query, rows: list[dict]):
        data_dir = tmp_path_factory.mktemp("shop")
        append_rows(data_dir, "purchases", rows)
        return (
            query(spark, str(data_dir))
            .toArrow()
            .to_pandas()
            .sort_values("uid", ignore_index=True)
        )

    return run_query


def is_past(row: dict) -> bool:
    return row["event_time"] is not None and row["event_time"].date() < CUTOFF


def products_by_buyer(rows) -> dict[int, set[str]]:
    purchased = defaultdict(set)
    for row in rows:
        if row["uid"] is not None and row["product"] is not None:
            purchased[row["uid"]].add(row["product"])
    return purchased


def area_under_curve(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_beats_previous_block_baseline_without_leakage(run_on, purchases):
    result = run_on(next_block_forecast, purchases)
    counts = Counter(row["uid"] for row in purchases)
    last_blocks = {uid: count // 10 - 1 for uid, count in counts.items() if count >= 20}
    assert dict(zip(result.uid, result.window_no)) == last_blocks
    mae = (result.predicted - result.actual).abs().mean()
    assert mae < 0.95 * (result.previous - result.actual).abs().mean()

    running_counts, perturbed_rows = Counter(), []
    for row in purchases:
        is_held_out = running_counts[row["uid"]] // 10 >= last_blocks.get(
            row["uid"], math.inf
        )
        perturbed_rows.append({**row, "price": "$1e308"} if is_held_out else row)
        running_counts[row["uid"]] += 1
    assert np.allclose(
        run_on(next_block_forecast, perturbed_rows).predicted,
        result.predicted,
        rtol=1e-9,
    )


def test_repeat_buyer_scores_beat_purchase_count_baseline_without_leakage(
    run_on, purchases
):
    result = run_on(repeat_buyer_scores, purchases)
    train_rows = list(filter(is_past, purchases))
    assert dict(zip(result.uid, result.purchases_before)) == Counter(
        row["uid"] for row in train_rows
    )
    repeat_buyers = {row["uid"] for row in purchases if not is_past(row)}
    assert set(result.uid[result.bought_again]) == repeat_buyers
    baseline_auc = area_under_curve(result.purchases_before, result.bought_again)
    assert area_under_curve(result.score, result.bought_again) > baseline_auc + 0.03
    assert np.allclose(
        run_on(repeat_buyer_scores, train_rows).score, result.score, rtol=1e-9
    )


def test_recommendations_beat_popularity_baseline(run_on, purchases):
    result = run_on(product_recommendations, purchases)
    train = products_by_buyer(filter(is_past, purchases))
    holdout = products_by_buyer(row for row in purchases if not is_past(row))
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[uid].intersection(
                [p for p in best_sellers if p not in train[uid]][:5]
            )
        )
        for uid in train
    )
    recommended = products_by_buyer(result.to_dict("records"))
    assert all(len(recommended[uid] - train[uid]) == 5 for uid in train)
    assert (
        sum(len(recommended[uid] & holdout[uid]) for uid in train)
        > 1.25 * baseline_hits
    )


def test_recommendations_are_limited_to_unpurchased_products(spark, awkward_dir):
    purchased = products_by_buyer(
        filter(is_past, awkward.generate_tables()["purchases"])
    )
    catalog = set().union(*purchased.values())
    with force_skew_handling(spark):
        recommendations = collect_sorted_rows(
            product_recommendations(spark, awkward_dir)
        )
    expected_counts = {
        uid: min(5, len(catalog - products)) for uid, products in purchased.items()
    }
    assert {0, 5} < set(expected_counts.values())
    expected = [
        (uid, rank + 1)
        for uid in sorted(expected_counts)
        for rank in range(expected_counts[uid])
    ]
    assert [row[:2] for row in recommendations] == expected
    assert all(
        product in catalog - purchased[uid] for uid, _, product in recommendations
    )


def test_recommendations_do_not_broadcast_unbounded_tables(
    spark, awkward_dir, monkeypatch, capsys
):
    def explain_and_materialize(df, label, materialize=storage.materialize):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(storage, "materialize", explain_and_materialize)
    product_recommendations(spark, awkward_dir).explain()
    joins = re.findall(r"(\w+Join) \[(\w+)#", capsys.readouterr().out)
    assert set(joins) == {("SortMergeJoin", key) for key in ("item", "uid", "group")}


def test_segments_are_compact_and_ordered_by_purchase_frequency(run_on, purchases):
    result = run_on(spend_segments, purchases)
    features = np.log(result[["purchases", "average"]].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert squared_distances.min(axis=1).sum() <= 0.45 * (features**2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_forecast_fits_on_few_blocks(run_on):
    doubling_prices = [
        (uid, uid * 2**block)
        for uid in (1, 3, 9)
        for block in range(4)
        for _ in range(10)
    ]
    rows = [
        {"seq": n, "uid": uid, "price": f"${price}"}
        for n, (uid, price) in enumerate(doubling_prices)
    ]
    result = run_on(next_block_forecast, rows)
    assert (result.predicted > 1.2 * result.previous).all() and len(result) == 3


def test_recommender_learns_preferences_from_few_buyers(run_on):
    baskets = ["abc"] * 12 + ["xyz", "xyz", "xy"]
    rows = [
        {"uid": uid, "product": product, "event_time": timestamp_at(0)}
        for uid, basket in enumerate(baskets)
        for product in basket
    ]
    recommendations = run_on(product_recommendations, rows).query(
        "uid == 14 and place == 1"
    )
    assert list(recommendations["product"]) == ["z"]


@pytest.mark.parametrize("buyers", [1, 60])
def test_models_handle_identical_buyers(run_on, buyers):
    rows = [
        {
            "seq": seq,
            "uid": seq % buyers,
            "product": "lamp",
            "price": "$2",
            "event_time": timestamp_at(0),
        }
        for seq in range(30 * buyers)
    ]
    assert np.allclose(run_on(next_block_forecast, rows).predicted, [2.0] * buyers)
    assert (
        list(run_on(repeat_buyer_scores, rows).score.between(0, 0.5)) == [True] * buyers
    )
    assert list(run_on(spend_segments, rows).segment) == [0] * buyers
    assert run_on(product_recommendations, rows).empty


def test_models_return_finite_values_on_edge_case_rows(spark, run_on):
    rows = awkward.generate_tables()["purchases"]
    with force_skew_handling(spark):
        forecasts = run_on(next_block_forecast, rows)
    assert len(forecasts) > 3 and np.isfinite(forecasts.predicted).all()
    assert run_on(repeat_buyer_scores, rows).score.between(0, 1).all()
    assert set(run_on(spend_segments, rows).segment) == {0, 1, 2, 3}
