"""Tests that temperature sampling meets its targets and each source's share of the token budget."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import collect_sorted_rows, force_skew_handling
from tillflow.llm.mixing import MixTarget, mix_sources

SCHEMA = "doc_id bigint, source string, size bigint"
MAX_SIZE = 40
_rng = random.Random(0)
_sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
DOCS = [
    (doc_id, source, _rng.randint(1, MAX_SIZE))
    for doc_id, source in enumerate(_sources)
]
TOKENS_BY_SOURCE = {
    source: sum(size for _, s, size in DOCS if s == source) for source in set(_sources)
}
TOTAL_TOKENS = sum(TOKENS_BY_SOURCE.values())


def mixed(spark, target: MixTarget, rows=DOCS, **options):
    return mix_sources(
        make_df(spark, rows, SCHEMA), F.col("size"), target, block_docs=16, **options
    )


def check_and_get_weights(samples: list, budget: int) -> dict:
    """Validate the samples against the source weights for their exponent and return the weights."""
    raw_weights = {
        source: tokens ** samples[0].exponent
        for source, tokens in TOKENS_BY_SOURCE.items()
    }
    weights = {
        source: value / sum(raw_weights.values())
        for source, value in raw_weights.items()
    }
    for source, weight in weights.items():
        source_rows = sorted(
            (row for row in samples if row.source == source),
            key=lambda row: row.position,
        )
        assert source_rows[0].weight == pytest.approx(weight)
        assert (
            abs(sum(row.size for row in source_rows) - weight * budget)
            <= MAX_SIZE / 2 + 1
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
        sample_counts, epochs = (
            Counter(row.doc_id for row in source_rows),
            weight * budget / TOKENS_BY_SOURCE[source],
        )
        allowed_counts = {math.floor(epochs), math.ceil(epochs)}
        assert {
            sample_counts[doc_id] for doc_id, s, _ in DOCS if s == source
        } <= allowed_counts
    return weights


def test_meets_entropy_target_and_interleaves_sources(spark):
    samples = mixed(spark, MixTarget(entropy=0.8, max_epochs=50)).collect()
    weights = check_and_get_weights(samples, TOTAL_TOKENS)
    entropy = -sum(weight * math.log(weight) for weight in weights.values()) / math.log(
        3
    )
    assert 0.8 <= entropy < 0.80001
    for source, weight in weights.items():
        first_quarter_tokens = sum(
            row.size for row in samples if row.source == source and row.position < 0.25
        )
        assert abs(first_quarter_tokens - weight * TOTAL_TOKENS / 4) <= MAX_SIZE


def test_max_epochs_takes_precedence_over_entropy_target(spark):
    samples = mixed(
        spark, MixTarget(entropy=1, max_epochs=3, budget_tokens=TOTAL_TOKENS // 2)
    ).collect()
    weights = check_and_get_weights(samples, TOTAL_TOKENS // 2)
    assert 2.9999 < weights[None] * (TOTAL_TOKENS // 2) / TOKENS_BY_SOURCE[None] <= 3
    assert max(Counter(row.doc_id for row in samples).values()) == 3


def test_samples_each_document_once_when_entropy_target_is_already_met(spark):
    sampled_df = mixed(spark, MixTarget(entropy=0.1))
    assert collect_sorted_rows(sampled_df.select("doc_id", "epoch", "exponent")) == [
        (n, 0, 1.0) for n in range(1000)
    ]


def test_sampling_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    def get_sample_order(**options) -> list[tuple]:
        sampled_df = mixed(spark, MixTarget(), **options).orderBy("position", "source")
        return [(row.doc_id, row.epoch) for row in sampled_df.collect()]

    baseline = get_sample_order()
    with force_skew_handling(spark):
        assert get_sample_order(rows=DOCS[::-1]) == baseline
    assert set(get_sample_order(seed=1)) != set(baseline)
    ids_by_epoch = [
        [doc_id for doc_id, epoch in baseline if doc_id >= 980 and epoch == e]
        for e in (0, 1)
    ]
    assert ids_by_epoch[0] != ids_by_epoch[1] and sorted(ids_by_epoch[0]) == sorted(
        ids_by_epoch[1]
    )


def test_rejects_infeasible_targets(spark):
    with pytest.raises(ValueError, match="epochs"):
        mixed(spark, MixTarget(max_epochs=2, budget_tokens=3 * TOTAL_TOKENS))
    with pytest.raises(ValueError, match="Out of range"):
        MixTarget(entropy=1.5)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "a", 5), (1, "a", 5), (1, "a", 5), (2, "a", 0), (3, "b", None)]
    docs = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "epoch row block tokens id draw"
    )
    sampled_df = mix_sources(docs, F.col("size"))
    assert sampled_df.columns == [*docs.columns, "position", "weight", "exponent"]
    expected = [(doc_id, 0, "clash", "clash") for doc_id in (None, 1, 1)]
    assert (
        collect_sorted_rows(sampled_df.select("doc_id", "epoch", "row", "draw"))
        == expected
    )
    assert collect_sorted_rows(sampled_df.select("position")) == [
        (2.5 / 15,),
        (7.5 / 15,),
        (12.5 / 15,),
    ]
