"""Tests for the rule ensemble's sparsity, lasso optimality and accuracy on held-out data."""

import numpy as np
import pytest

from tests.llm.corpus import (
    make_df,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_sorted_rows, sample_dir
from tillflow.llm.queries import quality_scores
from tillflow.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    RuleFitting,
    fit_rule_ensemble,
    fit_rules,
    lasso_logistic,
    score_quality,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = rng.random((3_000, 20)) < 0.4
    labels = (
        rng.random(3_000) < 1 / (1 + np.exp(1 - design_matrix[:, :3] @ [2, -3, 1]))
    ).astype(float)
    intercept, *weights = lasso_logistic(design_matrix, labels, 0.01)
    residuals = labels - 1 / (1 + np.exp(-intercept - design_matrix @ weights))
    gradient = residuals @ design_matrix / len(labels)
    is_active = np.array(weights) != 0
    assert (
        np.flatnonzero(is_active).tolist() == [0, 1, 2] and abs(residuals.mean()) < 1e-4
    )
    assert np.allclose(
        gradient[is_active], 0.01 * np.sign(weights)[is_active], atol=1e-4
    )
    assert (abs(gradient[~is_active]) <= 0.01).all()


def test_learns_conjunction_from_noisy_labels():
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(4_000) for name in "abcd"} for _ in range(2)
    )

    def get_true_labels(features: dict) -> np.ndarray:
        return (features["a"] > 0.4) & (features["b"] <= 0.7)

    labels = get_true_labels(train_features) ^ (rng.random(4_000) < 0.05)
    model = fit_rules(train_features, labels.astype(float), RuleFitting(lasso=0.005))
    log_odds = model.intercept + sum(
        weight * np.all([condition.holds(test_features) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    assert ((log_odds > 0) == get_true_labels(test_features)).mean() > 0.99 and len(
        model.weights
    ) < 12
    assert " if a > 0." in str(model).splitlines()[1]


def test_rules_compile_to_native_projection(spark):
    is_short = Condition("n_words", False, 2)
    is_noisy = Condition("symbol_ratio", True, 0.5)
    model = RuleEnsemble(1.0, {(is_short,): -2.0, (is_short, is_noisy): -3.0})
    texts = [None, "a #", "# #", "# # #"]
    scored_df = score_quality(
        with_conflicting_columns(make_df(spark, enumerate(texts)), "score fields"),
        model,
    )
    expected = [
        pytest.approx(1 / (1 + np.exp(-log_odds))) for log_odds in (-1, -1, -4, 1)
    ]
    assert collect_sorted_rows(scored_df.select("doc_id", "score")) == list(
        enumerate(expected)
    )
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "xxhash64" not in get_physical_plan(scored_df)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    scores = collect_sorted_rows(quality_scores(spark, data_dir))
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in scores
        if is_held_out and doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    held_out[doc_id] == label
                    for doc_id in held_out
                    if labels[doc_id] == label
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    documents = read_stored_rows(data_dir, "documents", "doc_id", "text")[::-1]
    modified_dir = write_tables(tmp_path, documents=documents, labels=flipped_labels)
    assert collect_sorted_rows(quality_scores(spark, modified_dir)) == scores


def test_ignores_invalid_and_duplicate_labels_and_respects_max_rows(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(None, "a"), *((n, generate_text(n, n)) for n in range(20))]),
        "label id",
    )
    invalid_labels = [(None, 0), (1, None), (2, 7), (99, 0)]
    labels = with_conflicting_columns(
        make_df(
            spark, [*invalid_labels, *[(n, 1) for n in range(9)] * 2], LABELS_SCHEMA
        ),
        "text",
    )

    def fit_and_score(labels, **options) -> float:
        model = fit_rule_ensemble(docs, labels, RuleFitting(**options))
        (score,) = {row.score for row in score_quality(docs, model).collect()}
        return score

    assert fit_and_score(labels) == pytest.approx(9.5 / 10)
    assert fit_and_score(labels, max_rows=4) == pytest.approx(4.5 / 5)
    assert fit_and_score(make_df(spark, [], LABELS_SCHEMA)) == 0.5
