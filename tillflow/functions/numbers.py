"""Column expressions for parsing numbers. Invalid input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.text import matches_fully

# Numeric patterns. Possessive quantifiers prevent backtracking on long digit sequences.
INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
HEX_FLOAT = r"0[xX](?:[0-9a-fA-F]++\.?[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP][+-]?[0-9]++"
FLOAT_LITERAL = rf"[+-]?(?:NaN|Infinity|(?:{DECIMAL}|{HEX_FLOAT})[fFdD]?)"


def integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse unpadded ASCII digits with an optional sign. Return null on `sql_type` overflow."""
    return F.when(matches_fully(text, INTEGER), text.try_cast(sql_type))


def is_number(text: Column) -> Column:
    """Check whether text is a floating-point literal. A cast would also accept `inf` and `nan`."""
    return matches_fully(text, FLOAT_LITERAL)


def is_finite(number: Column) -> Column:
    return F.abs(number) < math.inf


def amount(price: Column) -> Column:
    """Parse a price such as `$12.50` as a finite decimal number, ignoring `$` signs and padding.

    A cast already trims the padding and is much cheaper than a regex. The only other finite values
    it accepts are literals such as `1f`, `1d` and `0x1p3`, which are rejected by checking for
    `f`, `d` and `x`.
    """
    number = F.replace(price, F.lit("$")).try_cast("double")
    lowered = F.lower(price)
    is_decimal = ~(
        lowered.contains("f") | lowered.contains("d") | lowered.contains("x")
    )
    return F.when(is_finite(number) & is_decimal, number)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Compute exact integer floor division. Using `/` would convert to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
