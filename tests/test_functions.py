"""Tests for column expressions, using Python's parsing as the reference."""

import math
import re
from datetime import date, datetime, timedelta, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, setting
from tillflow.functions import numbers, text, times

PADDING = "".join(map(chr, range(0x21)))


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that an expression maps each key of a dictionary to its value."""

    def assert_expression(expression, expected: dict, sql_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            list(enumerate(expected)), f"index int, value {sql_type}"
        )
        with setting(spark, "spark.sql.ansi.enabled", request.param):
            results = collect_sorted_rows(
                input_df.select("index", expression(F.col("value")))
            )
        assert dict(zip(expected, (result for _, result in results))) == expected

    return assert_expression


def test_amount_parses_only_finite_decimals(check):
    def parse_with_regex(price: str) -> float | None:
        stripped = price.replace("$", "").strip(PADDING)
        is_decimal = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
        )
        return (
            float(stripped) if is_decimal and math.isfinite(float(stripped)) else None
        )

    short_inputs = (
        "".join(chars)
        for size in range(5)
        for chars in product("$1.-e\tD", repeat=size)
    )
    edge_cases = [
        "0x1p3",
        "0X1P3",
        "1F",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "+1E-999",
        "$1,000",
    ]
    edge_cases += [
        "1_0",
        "٣",
        "1\u0085",
        "\x001",
        "1\x7f",
        "\xa01",
        "$12.50",
        "9" * 400,
    ]
    check(
        numbers.amount,
        {
            None: None,
            **{
                price: parse_with_regex(price) for price in [*short_inputs, *edge_cases]
            },
        },
    )


def test_integer_allows_signs_and_leading_zeros_but_not_whitespace(check):
    valid = {"+007": 7, "-0": 0, str(-(2**63)): -(2**63), "0" * 40 + "1": 1}
    invalid = ["", " 1", "1\n", "1.0", "1L", "٣", "+", str(2**63), None]
    check(numbers.integer, valid | dict.fromkeys(invalid))


def test_is_number_recognizes_float_literals(check):
    literals = [
        "1234",
        "1e10",
        "12.5f",
        "100d",
        "0x1p3",
        "0X.aP-1D",
        "-NaN",
        "Infinity",
        "1.",
    ]
    non_literals = [
        "infinity",
        "-inf",
        "nan",
        "0x10",
        "1_000",
        "NaNd",
        ".",
        "1e",
        "12\u2028",
    ]
    check(
        numbers.is_number,
        dict.fromkeys(literals, True) | dict.fromkeys(non_literals, False),
    )


def test_floor_div_is_exact_beyond_double_precision(check):
    values = [0, 9, 10, -1, -10, -11, 2**62 + 9]
    check(
        lambda value: numbers.floor_div(value, 10),
        {n: n // 10 for n in values},
        "bigint",
    )


def test_trimmed_strips_control_characters_but_not_unicode_spaces(check):
    samples = [
        "",
        " ",
        "\t a b \x00",
        "\xa0a\u2003",
        "a\nb ",
        "😀 ",
        "x".center(20_000),
    ]
    check(text.trimmed, {sample: sample.strip(PADDING) for sample in samples})


def test_utf16_length_and_ascii_lower(check):
    check(text.utf16_length, {"": 0, "é": 1, "\uffff": 1, "😀a😀": 5})
    check(text.ascii_lower, {"AÉİZ ß": "aÉİz ß", "@AIZ[": "@aiz["})


def test_utf8_text_replaces_invalid_bytes_like_python(check):
    # Synthetic payloads with deliberately corrupted bytes.
    payloads = map(bytes, product(b"A\x80\xa0\xc2\xe2\xed\xf0\xff", repeat=3))
    check(
        text.utf8_text,
        {raw: raw.decode(errors="replace") for raw in payloads},
        "binary",
    )


def test_parses_timestamp_formats(check):
    timestamp = utc(2024, 1, 25, 10, 2, 54)
    iso_cases = {
        "2024-01-25T10:02:54Z": timestamp,
        "2024-01-25T10:02:54.123456999Z": timestamp.replace(microsecond=123_456),
        **dict.fromkeys(
            ["2023-02-29T00:00:00Z", "2024-01-25T10:02:60Z", "2024-01-25", "-1"]
        ),
    }
    malformed = "+55988-11-28T21:33:20Z"
    epoch_seconds = "1706176974"
    check(times.iso_time, iso_cases | {malformed: None, epoch_seconds: None})
    check(
        times.iso_or_epoch_time,
        iso_cases | {malformed: None, epoch_seconds: timestamp, "1" * 11: None},
    )
    check(
        times.iso_or_repaired_time,
        iso_cases | {malformed: utc(2024, 1, 8, 0, 2, 44), epoch_seconds: None},
    )


def test_iso_text_uses_fewest_fractional_digits(check):
    expected = {
        utc(2024, 9, 29, 3, 0, 54): "2024-09-29T03:00:54Z",
        utc(2024, 1, 25, 10, 2, 54, 120_000): "2024-01-25T10:02:54.120Z",
        utc(2024, 1, 25, 10, 2, 54, 100): "2024-01-25T10:02:54.000100Z",
        utc(1969, 12, 31, 23, 59, 59, 1_000): "1969-12-31T23:59:59.001Z",
        None: None,
    }
    check(times.iso_text, expected, "timestamp")


def test_dates_and_windows_round_down_before_epoch(check):
    pre_epoch = utc(1969, 12, 31, 23, 59, 59, 999_999)
    expected_dates = {pre_epoch: date(1969, 12, 31), utc(1970, 1, 1): date(1970, 1, 1)}
    check(times.utc_date, expected_dates, "timestamp")
    expected_start = utc(1969, 12, 31, 23, 59, 40)
    check(
        lambda time: times.window_start(time, timedelta(seconds=20)),
        {pre_epoch: expected_start},
        "timestamp",
    )
