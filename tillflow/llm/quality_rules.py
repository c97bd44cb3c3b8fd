"""Threshold-based quality rules on text statistics, compiled into a single Spark projection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.expressions import let
from tillflow.llm.tables import expand_struct
from tillflow.llm.text_statistics import compute_statistics


@dataclass(frozen=True)
class Threshold:
    """Inclusive lower and upper bounds for a statistic. None means unbounded.

    Ratios are noisy for short texts, so the rule applies only with at least `min_words` words.
    """

    statistic: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0

    def is_broken(self, stats: Column) -> Column:
        value = stats[self.statistic]
        too_low = F.lit(False) if self.low is None else value < self.low
        too_high = F.lit(False) if self.high is None else value > self.high
        return (stats["n_words"] >= self.min_words) & (too_low | too_high)


# Defaults for prose in the languages covered by `text_statistics.STOP_WORDS`.
PROSE_THRESHOLDS = (
    Threshold("n_words", low=10),
    Threshold("repeat_word_ratio", high=0.2),
    Threshold("mean_word_length", low=2, high=15),
    Threshold("symbol_ratio", high=0.25),
    Threshold("letterless_word_ratio", high=0.4, min_words=20),
    Threshold("capital_run_ratio", high=0.5),
    Threshold("stop_word_ratio", low=0.02, min_words=80),
    Threshold("dup_line_ratio", high=0.6, min_words=50),
    Threshold("bullet_line_ratio", high=0.9, min_words=50),
    Threshold("ellipsis_line_ratio", high=0.5, min_words=50),
)


def compile_rules(
    text: Column, thresholds: Sequence[Threshold], report: Sequence[str] = ()
) -> Column:
    """Return one struct expression with the `report` statistics, `failed_rules` and `kept`."""
    names = ["n_words", *(threshold.statistic for threshold in thresholds), *report]

    def evaluate_rules(stats: Column) -> Column:
        violations = (
            F.when(rule.is_broken(stats), rule.statistic) for rule in thresholds
        )
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        report_columns = (stats[name].alias(name) for name in report)
        passed = F.size(failed_rules) == 0
        return F.struct(
            *report_columns, failed_rules.alias("failed_rules"), passed.alias("kept")
        )

    return let(compute_statistics(text, names), evaluate_rules)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    report: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Add `failed_rules` (the out-of-range statistics, in `thresholds` order) and a `kept` flag.

    The statistics named in `report` are also added. Existing columns with these names are replaced.
    Each row is evaluated independently on its full text, with no shuffle, so duplicate rows get the
    same result and empty input produces empty output. A null, empty or blank text has 0 for every
    statistic, so the default thresholds reject it. A value equal to a threshold passes.
    """
    return expand_struct(docs, compile_rules(F.col(text_column), thresholds, report))
