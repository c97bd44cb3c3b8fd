"""Test the maximum-entropy model's normalization, gradient and predictions on held-out text."""

import math
import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import WORDS, make_df, run_sql, with_conflicting_columns
from tests.support import assert_results_equal, collect_sorted_rows, sample_dir
from tillflow.llm.language_model import TrainingConfig, fit_language_model, score_texts
from tillflow.llm.maxent_model import END_TOKEN, MaxEntModel, Vocabulary
from tillflow.llm.queries import language_model_scores

SMALL_CONFIG = TrainingConfig(hash_bits=12)


@pytest.fixture(scope="module")
def random_model() -> MaxEntModel:
    rng = np.random.default_rng(0)
    counts = rng.zipf(1.5, 401).clip(max=900)
    vocabulary = Vocabulary.build(
        pa.array([*WORDS[:400], END_TOKEN]), counts, counts.sum() + 401 + 77
    )
    untrained = MaxEntModel.untrained(vocabulary, 6)
    return replace(
        untrained,
        weights=rng.normal(0, 0.5, untrained.weights.shape).astype(np.float32),
    )


def generate_markov_text(seed: int, lag: int) -> str:
    """Generate text in which each word is usually determined by the one `lag` positions earlier."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(40) for _ in range(lag)]
    while len(word_ids) < 200:
        word_ids.append(
            (7 * word_ids[-lag] + 1) % 40 if rng.random() < 0.8 else rng.randrange(40)
        )
    return " ".join(WORDS[word_id] for word_id in word_ids)


@pytest.mark.parametrize("context", [[], [5], [401, 17]])
def test_probabilities_sum_to_one_in_every_context(random_model, context):
    unigram_mass = np.append(random_model.vocabulary.counts + 1, 77)
    sequences = np.array([[*context, token, 0] for token in range(402)])
    gains = random_model.log10_gains(sequences.ravel()).reshape(sequences.shape)[
        :, len(context)
    ]
    assert unigram_mass @ 10**gains / unigram_mass.sum() == pytest.approx(1, abs=1e-5)


def test_feature_count_gradient_matches_finite_difference(random_model):
    rng = np.random.default_rng(1)
    tokens = np.append(rng.integers(0, 402, 20_000), 0)
    observed, expected = np.zeros((2, *random_model.weights.shape), np.float32)
    random_model.count_features(tokens, observed, expected)
    step = rng.normal(0, 0.005, observed.shape).astype(np.float32)
    model_plus, model_minus = (
        replace(random_model, weights=random_model.weights + s) for s in (step, -step)
    )
    finite_diff = (
        (model_plus.log10_gains(tokens) - model_minus.log10_gains(tokens)).sum()
        * math.log(10)
        / 2
    )
    assert finite_diff == pytest.approx(((observed - expected) * step).sum(), rel=0.01)


@pytest.mark.parametrize("between", [[], [7]], ids=["last", "before last"])
def test_each_context_word_yields_distinct_gains(between):
    words = [f"word{n}" for n in range(6_000)]
    vocabulary = Vocabulary.build(
        pa.array([END_TOKEN, *words[:5_000]]), np.ones(5_001, int), 12_000
    )
    untrained = MaxEntModel.untrained(vocabulary, 15)
    weights = (
        np.random.default_rng(0)
        .normal(0, 0.5, untrained.weights.shape)
        .astype(np.float32)
    )
    word_ids = vocabulary.numbers_of(pa.array(words))
    sequences = np.array(
        [[[n, *between, token, 0] for token in (1, 2_000, 4_000)] for n in word_ids]
    )
    gains = (
        replace(untrained, weights=weights)
        .log10_gains(sequences.ravel())
        .reshape(sequences.shape)
    )
    assert len(np.unique(gains[:, :, -2].round(5), axis=0)) == len(words)


def test_hash_bits_scale_with_corpus_size_up_to_max():
    config = TrainingConfig(max_hash_bits=20)
    assert [config.hash_bits_for(n) for n in (0, 200_000, 10**12)] == [15, 18, 20]
    assert SMALL_CONFIG.hash_bits_for(10**12) == 12


def test_unigram_columns_match_reference_sql(spark, corpus_dir):
    scores_df = language_model_scores(spark, corpus_dir)
    assert_results_equal(scores_df.drop("score"), run_sql("unigram_scores", corpus_dir))
    assert all(
        -math.inf < score < 0
        for (score,) in collect_sorted_rows(scores_df.select("score"))
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = (
        language_model_scores(spark, sample_dir("sf0.01")).filter("held_out").collect()
    )
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.1 * sum(row.n_tokens for row in held_out)


@pytest.mark.parametrize("gap", [1, 2])
def test_learns_bigrams_and_skip_grams(spark, gap):
    model = fit_language_model(
        make_df(spark, ((n, generate_markov_text(n, gap)) for n in range(150))),
        SMALL_CONFIG,
    )
    words = generate_markov_text(999, gap).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    original, shuffled = sorted(
        score_texts(make_df(spark, enumerate(texts)), model).collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < 1.8 * original.score


def test_scores_are_invariant_to_partitioning_and_unigrams_to_broadcast_size(spark):
    docs = make_df(
        spark,
        (
            (n, f"{generate_markov_text(n, 1)} rare{n // 2} {'long' * 20}")
            for n in range(30)
        ),
    )

    def fit_and_score(training_docs, config: TrainingConfig) -> np.ndarray:
        return np.array(
            collect_sorted_rows(
                score_texts(docs, fit_language_model(training_docs, config))
            )
        )

    baseline = fit_and_score(docs, SMALL_CONFIG)
    assert np.allclose(
        fit_and_score(docs.repartition(7), SMALL_CONFIG), baseline, rtol=1e-5
    )
    assert np.allclose(
        fit_and_score(docs, replace(SMALL_CONFIG, frequent_words=5))[:, :4],
        baseline[:, :4],
        rtol=1e-12,
    )


def test_peak_driver_memory_during_fit_stays_near_weights_size(spark):
    docs = make_df(spark, ((n, generate_markov_text(n, 1)) for n in range(30)))
    tracemalloc.start()
    try:
        weights = fit_language_model(
            docs, TrainingConfig(hash_bits=16, updates=2)
        ).core.weights
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert weights.any(axis=(2, 3)).all() and peak_bytes < 1.5 * weights.nbytes


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "A b"), (1, "b zz"), (1, "b zz"), (2, None)]
    docs = with_conflicting_columns(
        make_df(spark, rows), "id token count row rare score"
    )
    model = fit_language_model(
        make_df(spark, [(1, "a b b")] * 2), replace(SMALL_CONFIG, frequent_words=0)
    )
    scores = collect_sorted_rows(score_texts(docs, model).drop("score"))
    expected = [
        (None, 3, 3, 3 * 5 * 3),
        (1, 3, 2, 5 * 3),
        (1, 3, 2, 5 * 3),
        (2, 1, 1, 3),
    ]
    assert scores == [
        (*row, pytest.approx(math.log10(p / 12 ** row[1]))) for *row, p in expected
    ]


def test_empty_training_set_yields_no_known_tokens_and_zero_scores(spark):
    model = fit_language_model(make_df(spark, []), SMALL_CONFIG)
    assert collect_sorted_rows(score_texts(make_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
