"""Column expressions for word-level text processing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.text import ascii_lower

# Matches a run of anything except non-alphanumeric ASCII. The class lists every character because
# Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
_ALNUM_WORD_PATTERN = "[^{}]+".format(
    "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it for reuse in `body`, including inside nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace (U+0009 to U+000D and space)."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def normalized_words(text: Column) -> Column:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(text)), F.lit(_ALNUM_WORD_PATTERN), 0
    )


def normalized_word_count(text: Column) -> Column:
    """Count the `normalized_words` without the cost of lowercasing them."""
    return F.regexp_count(null_to_empty(text), F.lit(_ALNUM_WORD_PATTERN)).cast(
        "bigint"
    )


def window_starts(values: Column, width: Column | int) -> Column:
    """Return the zero-based start index of each sliding window of `width` values."""
    last_start = F.size(values) - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def ngram_hash(words: Column, start: Column, width: int) -> Column:
    return F.xxhash64(
        words[start], *(words[start + offset] for offset in range(1, width))
    )


def count_covered_positions(starts: Column, width: int) -> Column:
    """Count the positions covered by windows of `width`. `starts` must be sorted and distinct."""
    newly_covered = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width))
    )
    return F.aggregate(newly_covered, F.lit(0), lambda total, count: total + count)
