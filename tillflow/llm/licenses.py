"""License detection using an ordered table of regex rules.

The rules are embedded in the query plan as a single array literal. A keyword prefilter ensures that
each regex only runs on texts containing all of its keywords. Where detections overlap, the highest
ranked suppresses the rest, so "lesser general public license" does not also count as "general
public license", and "not licensed under the gpl" yields no license.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.expressions import let, normalized_words
from tillflow.llm.license_signatures import SIGNATURES, Signature
from tillflow.llm.tables import expand_struct
from tillflow.operators.skew import array_literal

_RULES_TYPE = """array<struct<
    signature: int, label: string, priority: int, confidence: double,
    keywords: array<array<string>>, pattern: string
>>"""


def _numbered(words: Column) -> Column:
    """Format words as ` the:0 mit:1 license:2` so that regex matches include word positions."""
    return F.concat_ws(
        "", F.transform(words, lambda w, i: F.concat(F.lit(" "), w, F.lit(":"), i))
    )


def _build_rules_literal(signatures: Sequence[Signature]) -> Column:
    def to_indexed_pattern(pattern: str) -> str:
        return " (?:" + pattern.replace(" ", r"(?::\d+ )") + r"):\d+"

    rules = [
        {
            "signature": index,
            "label": signature.label,
            "priority": signature.priority,
            "confidence": signature.confidence,
            "keywords": signature.keyword_choices(),
            "pattern": to_indexed_pattern(signature.pattern),
        }
        for index, signature in enumerate(signatures)
    ]
    return array_literal(rules, _RULES_TYPE)


def _prefilter_rules(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the rules whose required keywords appear in the text."""
    keywords = {
        word
        for sig in signatures
        for choice in sig.keyword_choices()
        for word in choice
    }

    def filter_by_keywords(matched: Column) -> Column:
        def has_required_keywords(rule: Column) -> Column:
            return F.forall(
                rule["keywords"], lambda choice: F.arrays_overlap(choice, matched)
            )

        candidate_rules = F.filter(
            _build_rules_literal(signatures), has_required_keywords
        )
        return F.when(F.size(matched) > 0, candidate_rules).otherwise(F.array())

    matched_keywords = F.array_intersect(
        words, array_literal(sorted(keywords), "array<string>")
    )
    return let(matched_keywords, filter_by_keywords)


def _find_matches(words: Column, rules: Column) -> Column:
    def run_rule(indexed_text: Column, rule: Column) -> Column:
        def to_detection(match: Column) -> Column:
            first_word = F.substring_index(F.substring_index(match, " ", 2), ":", -1)
            return F.struct(
                first_word.cast("int").alias("first_word"),
                F.substring_index(match, ":", -1).cast("int").alias("last_word"),
                *(
                    rule[f].alias(f)
                    for f in ("signature", "label", "priority", "confidence")
                ),
            )

        return F.transform(
            F.regexp_extract_all(indexed_text, rule["pattern"], 0), to_detection
        )

    hits = let(
        _numbered(words),
        lambda text: F.transform(rules, lambda rule: run_rule(text, rule)),
    )
    return F.when(F.size(rules) > 0, F.sort_array(F.flatten(hits))).otherwise(F.array())


def _flag_suppressed(detections: Column) -> Column:
    """Flag detections that overlap a higher-ranked detection.

    Detections are ranked by priority, then length (so a span outranks those it contains), then
    signature order. Each detection is expanded to one entry per word, and sorting the entries finds
    the top-ranked detection at each position without pairwise comparisons.
    """

    def expand_to_words(detection: Column, index: Column) -> Column:
        first = detection["first_word"]
        last = detection["last_word"]
        return F.transform(
            F.sequence(first, last),
            lambda word: F.struct(
                word.alias("word"),
                (-detection["priority"]).alias("by_priority"),
                (first - last).alias("by_length"),
                detection["signature"].alias("by_order"),
                index.alias("detection"),
            ),
        )

    def resolve_overlaps(word_entries: Column) -> Column:
        def flag_top_ranked(entry: Column, i: Column) -> Column:
            is_top_ranked = ~F.get(word_entries, i - 1)["word"].eqNullSafe(
                entry["word"]
            )
            return F.struct(
                entry["detection"].alias("detection"), is_top_ranked.alias("has_won")
            )

        return F.sort_array(F.transform(word_entries, flag_top_ranked))

    def add_suppressed_flag(word_results: Column) -> Column:
        def is_worst_result(result: Column, i: Column) -> Column:
            return ~F.get(word_results, i - 1)["detection"].eqNullSafe(
                result["detection"]
            )

        return F.zip_with(
            detections,
            F.filter(word_results, is_worst_result),
            lambda detection, worst: detection.withField(
                "suppressed", ~worst["has_won"]
            ),
        )

    word_entries = F.sort_array(F.flatten(F.transform(detections, expand_to_words)))
    return let(let(word_entries, resolve_overlaps), add_suppressed_flag)


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    text_column: str = "text",
) -> DataFrame:
    """Detect licenses in each document's full text, in a single projection with no shuffle.

    Adds or replaces these columns: `n_words`; `detections`, all matches in text order, each with
    its zero-based word span, signature index and `suppressed` flag; `licenses`, the sorted distinct
    labels of unsuppressed detections; and `confidence`, the maximum confidence among them.

    Null, empty and unmatched texts have no detections and a confidence of 0. Duplicate rows get
    the same result, and empty input produces empty output. Ties between overlapping detections
    are broken in favor of the earlier signature.
    """

    def summarize(words: Column, detections: Column) -> Column:
        accepted = F.filter(
            detections, lambda d: ~d["suppressed"] & d["label"].isNotNull()
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            detections.alias("detections"),
            F.sort_array(F.array_distinct(accepted["label"])).alias("licenses"),
            F.coalesce(F.array_max(accepted["confidence"]), F.lit(0.0)).alias(
                "confidence"
            ),
        )

    def scan(words: Column) -> Column:
        hits = let(
            _prefilter_rules(words, signatures),
            lambda rules: _find_matches(words, rules),
        )
        return let(
            let(hits, _flag_suppressed), lambda detections: summarize(words, detections)
        )

    return expand_struct(docs, let(normalized_words(F.col(text_column)), scan))
