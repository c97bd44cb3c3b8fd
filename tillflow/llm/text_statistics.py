"""Text statistics (counts and ratios) as built-in Spark expressions.

Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
Each statistic runs in time linear in the text length, or at worst the time to sort its words.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.llm.expressions import (
    count_covered_positions,
    ngram_hash,
    let,
    null_to_empty,
    split_on_whitespace,
    window_starts,
)

REPEAT_NGRAM_SIZE = 5

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from has have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se una y
""".split()


class TextParts(NamedTuple):
    text: Column
    words: Column
    lines: Column


def _count_repeated_words(parts: TextParts) -> Column:
    """Count the words covered by any 5-gram that occurs more than once in the text."""
    words = parts.words

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash = F.get(sorted_ngrams, i - 1)["hash"]
            next_hash = F.get(sorted_ngrams, i + 1)["hash"]
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        starts = F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])
        return let(
            starts, lambda starts: count_covered_positions(starts, REPEAT_NGRAM_SIZE)
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        all_unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_unique, 0).otherwise(
            let(F.sort_array(ngrams), count_covered_words)
        )

    starts = window_starts(words, REPEAT_NGRAM_SIZE)
    return let(
        F.transform(starts, lambda start: ngram_hash(words, start, REPEAT_NGRAM_SIZE)),
        count_from_hashes,
    )


def _count_stop_words(parts: TextParts) -> Column:
    forms = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})
    return F.size(F.filter(parts.words, lambda word: word.isin(forms)))


def _make_regex_counter(pattern: str) -> Callable[[TextParts], Column]:
    return lambda parts: F.regexp_count(parts.text, F.lit(pattern))


def _make_line_counter(
    predicate: Callable[[Column], Column],
) -> Callable[[TextParts], Column]:
    return lambda parts: F.size(F.filter(parts.lines, predicate))


def _ends_with(pattern: str) -> Callable[[Column], Column]:
    return lambda line: F.substring(F.rtrim(line, F.lit(" \t\r")), -3, 3).rlike(
        f"({pattern})$"
    )


COUNTS: dict[str, Callable[[TextParts], Column]] = {
    "n_words": lambda parts: F.size(parts.words),
    "word_chars": lambda parts: F.length(F.concat_ws("", parts.words)),
    "n_distinct_words": lambda parts: F.size(F.array_distinct(parts.words)),
    "n_stop_words": _count_stop_words,
    "n_repeat_words": _count_repeated_words,
    "n_letterless_words": _make_regex_counter(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
    "n_capital_runs": _make_regex_counter(r"\p{Lu}\p{Lu}+"),
    "n_symbols": _make_regex_counter(r"[#*$%&|<>]"),
    "n_lines": lambda parts: F.size(parts.lines),
    "n_dup_lines": lambda parts: F.size(parts.lines)
    - F.size(F.array_distinct(parts.lines)),
    "n_bullet_lines": _make_line_counter(lambda line: line.rlike(r"^\s*[-*•‣◦]")),
    "n_ellipsis_lines": _make_line_counter(_ends_with(r"\.\.\.|…")),
    "n_sentence_lines": _make_line_counter(_ends_with('[.!?"”]')),
}

# Maps each ratio to its (numerator, denominator) counts. A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_ratio": ("n_distinct_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "capital_run_ratio": ("n_capital_runs", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "sentence_line_ratio": ("n_sentence_lines", "n_lines"),
}


def compute_statistics(text: Column, names: Iterable[str]) -> Column:
    """Return a struct of the named counts and ratios. Only the required counts are computed."""
    names = list(dict.fromkeys(names))
    unknown = [name for name in names if name not in COUNTS and name not in RATIOS]
    if unknown:
        raise ValueError(
            f"Unknown statistics {unknown}; choose from {[*COUNTS, *RATIOS]}"
        )
    required = dict.fromkeys(
        count for name in names for count in RATIOS.get(name, [name])
    )

    def compute_counts(tokenized: Column) -> Column:
        parts = TextParts(null_to_empty(text), tokenized["words"], tokenized["lines"])
        return F.struct(
            *(COUNTS[name](parts).cast("bigint").alias(name) for name in required)
        )

    def get_statistic(counts: Column, name: str) -> Column:
        if name in COUNTS:
            return counts[name]
        numerator, denominator = RATIOS[name]
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    lines = F.filter(F.split(null_to_empty(text), "\n"), lambda line: line.rlike(r"\S"))
    counts = let(
        F.struct(split_on_whitespace(text).alias("words"), lines.alias("lines")),
        compute_counts,
    )
    return let(
        counts,
        lambda counts: F.struct(*(get_statistic(counts, n).alias(n) for n in names)),
    )
