"""A quality classifier built from a small ensemble of weighted rules over text statistics.

Based on RuleFit (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). Shallow
boosted trees are trained on labelled rows, and the path to each node becomes a candidate rule.
L1-regularised logistic regression selects a sparse subset. The selected rules compile to a single
Spark expression that computes only the statistics they use.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.llm.expressions import let
from tillflow.llm.tables import expand_struct
from tillflow.llm.text_statistics import RATIOS, compute_statistics

FEATURES = ("n_words", "n_lines", *RATIOS)

_NEWTON_STEPS = 30
_COORDINATE_DESCENT_SWEEPS = 50
_TOLERANCE = 1e-4


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    cut: float

    def holds(self, features):
        """Evaluate the condition on a dict of NumPy arrays or on a struct column."""
        value = features[self.statistic]
        return value > self.cut if self.is_above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _simplify_path(path: Rule) -> Rule:
    """Keep only the last (tightest) bound for each statistic and direction in a tree path."""
    return tuple(
        sorted({(cond.statistic, cond.is_above): cond for cond in path}.values())
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as `intercept` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, text: Column) -> Column:
        def compute_log_odds(features: Column) -> Column:
            terms = (
                F.when(_evaluate_rule(r, features), w).otherwise(0.0)
                for r, w in self.weights.items()
            )
            return F.aggregate(
                F.array(*terms), F.lit(self.intercept), lambda acc, w: acc + w
            )

        names = [condition.statistic for rule in self.weights for condition in rule]
        log_odds = (
            let(compute_statistics(text, names), compute_log_odds)
            if names
            else F.lit(self.intercept)
        )
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


@dataclass(frozen=True)
class RuleFitting:
    """Training hyperparameters. Training uses at most `max_rows` labelled rows, sampled by hash."""

    max_rows: int = 50_000
    features: Sequence[str] = FEATURES
    trees: int = 24
    depth: int = 3
    min_leaf_rows: int = 2
    shrinkage: float = 0.3
    lasso: float = 2e-4
    seed: int = 0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _generate_tree_paths(
    features: dict, labels: np.ndarray, config: RuleFitting
) -> Iterator[Rule]:
    """Fit boosted trees with logistic loss, each on half the features, and yield all node paths."""
    sort_orders = {
        name: np.argsort(column, kind="stable") for name, column in features.items()
    }
    rng = np.random.default_rng(config.seed)
    log_odds = np.full(len(labels), _prior_log_odds(labels))

    def find_best_split(
        name: str, mask: np.ndarray, grad_stats: np.ndarray
    ) -> tuple[float, str, float]:
        rows = sort_orders[name][mask[sort_orders[name]]]
        column = features[name][rows]
        min_rows = config.min_leaf_rows
        splits = np.flatnonzero(np.diff(column) > 0)
        splits = splits[(splits + 1 >= min_rows) & (len(rows) - splits - 1 >= min_rows)]
        if not len(splits):
            return 0.0, name, 0.0
        prefix_sums = np.cumsum(grad_stats[:, rows], axis=1)
        total = prefix_sums[:, -1:]
        left = prefix_sums[:, splits]
        scores = [
            neg_grad**2 / (hessian + 1)
            for neg_grad, hessian in (left, total - left, total)
        ]
        gains = scores[0] + scores[1] - scores[2]
        best_split = splits[gains.argmax()]
        return gains.max(), name, float(column[best_split] + column[best_split + 1]) / 2

    for _ in range(config.trees):
        predicted = _sigmoid(log_odds)
        grad_stats = np.stack([labels - predicted, predicted * (1 - predicted)])
        names = rng.permutation(list(features))[: (len(features) + 1) // 2].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        for path, mask in nodes:
            candidates = (
                find_best_split(name, mask, grad_stats)
                for name in names
                if len(path) < config.depth
            )
            gain, name, threshold = max(candidates, default=(0.0, "", 0.0))
            if gain <= 0:
                neg_grad, hessian = grad_stats[:, mask].sum(axis=1)
                log_odds[mask] += config.shrinkage * neg_grad / (hessian + 1)
                continue
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                nodes.append(((*path, condition), mask & condition.holds(features)))
                yield _simplify_path((*path, condition))


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean logistic loss plus `penalty` times the L1 norm of the weights.

    `design` is a boolean design matrix. The first returned weight is the unpenalised intercept. Each
    Newton step solves its quadratic subproblem by coordinate descent on the matrix's distinct rows.
    """
    packed = np.packbits(np.column_stack([np.ones(len(labels), bool), design]), axis=1)
    packed, pattern_indices = np.unique(packed, axis=0, return_inverse=True)
    patterns = np.unpackbits(packed, axis=1, count=design.shape[1] + 1).astype(
        np.float32
    )
    freqs = np.bincount(pattern_indices.ravel()) / len(labels)
    positive_freqs = np.bincount(pattern_indices.ravel(), labels) / len(labels)

    weights = np.zeros(patterns.shape[1])
    for _ in range(_NEWTON_STEPS):
        prev_weights = weights.copy()
        predicted = _sigmoid(patterns @ weights.astype(np.float32))
        curvature = freqs * np.maximum(predicted * (1 - predicted), 1e-4)
        hessian = patterns.T @ (patterns * curvature[:, None].astype(np.float32))
        neg_grad = (
            (positive_freqs - freqs * predicted).astype(np.float32) @ patterns
        ).astype(float)
        for _ in range(_COORDINATE_DESCENT_SWEEPS):
            for j in np.union1d(
                np.flatnonzero((weights != 0) | (abs(neg_grad) > penalty)), [0]
            ):
                rho = hessian[j, j] * weights[j] + neg_grad[j]
                new_weight = (
                    np.sign(rho)
                    * max(abs(rho) - (penalty if j else 0), 0)
                    / hessian[j, j]
                )
                neg_grad -= hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
        if (
            np.sqrt(
                freqs @ (patterns @ (weights - prev_weights).astype(np.float32)) ** 2
            )
            < _TOLERANCE
        ):
            break
    return weights


def fit_rules(features: dict, labels: np.ndarray, config: RuleFitting) -> RuleEnsemble:
    """Fit on one array per feature. If several rules match the same rows, keep the shortest."""
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(_generate_tree_paths(features, labels, config), key=len):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    if not rules_by_mask:
        return RuleEnsemble(_prior_log_odds(labels), {})
    design = np.column_stack(
        [_evaluate_rule(rule, features) for rule in rules_by_mask.values()]
    )
    intercept, *weights = lasso_logistic(design, labels, config.lasso).tolist()
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules_by_mask.values(), weights) if w}
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    config: RuleFitting = RuleFitting(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleEnsemble:
    """Train on the documents labelled 0 or 1. The id is a join key, not a feature.

    Other labels, null ids and labels without a document are ignored. Duplicate labels count once,
    and conflicting labels are both kept. If no rule separates the labels, as with a single class or
    no rows, the model predicts the smoothed positive rate.
    """
    texts = docs.select(id_column, text_column).toDF("id", "text")
    valid_labels = labels.select(id_column, F.col(label_column).cast("int")).toDF(
        "id", "label"
    )
    valid_labels = (
        valid_labels.filter(F.col("label").isin(0, 1))
        .join(texts, "id", "left_semi")
        .distinct()
    )
    sort_keys = [F.xxhash64(F.lit(config.seed), "id"), "label"]
    sampled_labels = F.broadcast(
        valid_labels.orderBy(*sort_keys).limit(config.max_rows)
    )

    stats = compute_statistics(F.col("text"), config.features).alias("values")
    labelled = storage.materialize(
        texts.join(sampled_labels, "id").select("id", "label", stats), "labelled"
    )
    sample = (
        labelled.orderBy(*sort_keys, "values")
        .limit(config.max_rows)
        .select("label", "values.*")
    )
    table = sample.toArrow()
    features = {
        name: table[name].to_numpy().astype(np.float64) for name in config.features
    }
    return fit_rules(features, table["label"].to_numpy().astype(np.float64), config)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text_column: str = "text"
) -> DataFrame:
    """Add or replace `score`, between 0 and 1, in a single projection of built-in functions.

    A null or empty text is scored with 0 for every statistic. Identical texts get the same score,
    and empty input produces empty output.
    """
    return expand_struct(
        docs, F.struct(model.probability(F.col(text_column)).alias("score"))
    )
