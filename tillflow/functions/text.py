"""Column expressions for strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding characters: space and all ASCII control characters below it.
PADDING = r"[\x00-\x20]"


def matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def trimmed(text: Column) -> Column:
    """Strip padding from both ends. Spark's `trim` leaves tabs and other control characters."""
    return F.regexp_extract(text, rf"(?s)\A{PADDING}*+(.*(?<!{PADDING}))", 1)


def strip_trailing_commas(text: Column) -> Column:
    """Strip trailing commas. The regex scans the whole string, so it only runs when needed."""
    return F.when(
        text.endswith(","), F.regexp_replace(text, r"(?<!,),++\z", "")
    ).otherwise(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A-Z, using `lower` as a fast path for pure ASCII strings."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return F.length(text) + F.regexp_count(text, F.lit(r"[\x{10000}-\x{10FFFF}]"))


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def format_line_count(line: Column, count: Column) -> Column:
    """Concatenate a line and its count with no separator, as the text outputs expect."""
    return F.concat(line, count.cast("string"))
