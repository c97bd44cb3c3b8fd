"""Serialization and parsing of topic messages: comma-delimited fields with no quoting."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import integer
from tillflow.functions.text import utf8_text, strip_trailing_commas
from tillflow.functions.times import (
    is_misscaled_time,
    iso_or_repaired_time,
    iso_text,
    iso_time,
)
from tillflow.operators.columns import with_columns_evaluated_once
from tillflow.records import PURCHASE, RecordLayout

PROCESSED_PREFIX = "processed:"

# Matches a price with one `$` and optional sign and padding. A price without a decimal point must
# not be followed by a comma and a digit, since that could be a thousands separator, as in $1,000.
_PRICE_PATTERN = (
    r"[\x00-\x20]*+[+-]?\$[\x00-\x20]*+[+-]?"
    r"(?:[0-9]++\.[0-9]*+|\.[0-9]++|[0-9]++(?!,[0-9]))[\x00-\x20]*+"
)

# Matches a purchase whose only `$` is in its price, so address and product may contain commas.
# There is one capture group per field.
PURCHASE_RECOVERY_PATTERN = (
    rf"\A([^,]*+),([^,]*+),([^$]*),({_PRICE_PATTERN}),([^$]*),([^,]*+)\z"
)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def parse_typed_fields(
    layout: RecordLayout, fields: Column, parse_timestamp: Callable[[Column], Column]
) -> dict[str, Column]:
    """Parse a string array into the layout's typed fields; unparseable values become null."""
    parsers = {
        "bigint": integer,
        "timestamp": parse_timestamp,
        "string": lambda text: text,
    }
    return {
        name: parsers[data_type](F.get(fields, index))
        for index, (name, data_type) in enumerate(layout.fields.items())
    }


def type_error_reason(layout: RecordLayout) -> Column:
    """Return the error reason for the first field type that failed to parse, or null."""
    has_invalid_integer = _any(map(F.isnull, layout.fields_of("bigint")))
    has_invalid_timestamp = _any(map(F.isnull, layout.fields_of("timestamp")))
    return F.when(has_invalid_integer, "bad_integer").when(
        has_invalid_timestamp, "bad_time"
    )


def decode(messages: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each `payload` into columns, adding a `reason` if it is malformed.

    Trailing empty fields don't count and extra fields are ignored. Layouts that allow faulty
    timestamps also get a `repaired` flag.
    """
    field_count = len(layout.fields)
    text = strip_trailing_commas(utf8_text(F.col("payload")))
    fields = F.col("_fields")
    parse_timestamp = iso_or_repaired_time if layout.faulty_times else iso_time
    columns = parse_typed_fields(layout, fields, parse_timestamp)
    if layout.faulty_times:
        columns["repaired"] = is_misscaled_time(F.get(fields, field_count - 1))
    reason = (
        F.when(fields.isNull(), "no_payload")
        .when(F.size(fields) < field_count, "too_few_fields")
        .otherwise(type_error_reason(layout))
    )
    tokenized = messages.withColumn("_fields", F.split(text, ",", field_count + 1))
    return (
        with_columns_evaluated_once(tokenized, **columns)
        .withColumn("reason", reason)
        .drop("_fields")
    )


def realign_purchases(messages: DataFrame) -> DataFrame:
    """Parse the purchases whose fields are unambiguous despite embedded commas.

    Fields are located relative to the price and both ends of the message, rather than by index.
    All other messages are dropped.
    """
    text = strip_trailing_commas(utf8_text(F.col("payload")))
    groups = range(1, len(PURCHASE.fields) + 1)
    fields = F.array(
        *(F.regexp_extract(text, PURCHASE_RECOVERY_PATTERN, group) for group in groups)
    )
    parsed = with_columns_evaluated_once(
        messages, **parse_typed_fields(PURCHASE, fields, iso_time)
    )
    return parsed.filter(type_error_reason(PURCHASE).isNull())


def encode(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add each record's serialized `message` and `key`, and a `reason` if it fails validation.

    An embedded comma would shift later fields, and consumers require the account and timestamp.
    Other nulls are written as `null`. A `reason` from an earlier check is preserved.
    """

    def serialize_field(name: str, data_type: str) -> Column:
        text = (
            iso_text(F.col(name))
            if data_type == "timestamp"
            else F.col(name).cast("string")
        )
        return F.coalesce(text, F.lit("null"))

    has_comma = _any(F.col(name).contains(",") for name in layout.fields_of("string"))
    reason = (
        F.when(F.isnull(layout.account), "no_account")
        .when(_any(map(F.isnull, layout.fields_of("timestamp"))), "no_time")
        .when(has_comma, "comma_in_value")
    )
    return records.withColumns(
        {
            "key": F.col(layout.account),
            "message": F.concat_ws(
                ",", *(serialize_field(*field) for field in layout.fields.items())
            ),
            "reason": (
                F.coalesce("reason", reason) if "reason" in records.columns else reason
            ),
        }
    )


def with_message_text(messages: DataFrame) -> DataFrame:
    """Decode each UTF-8 `payload` into a `message` column."""
    return messages.withColumn("message", utf8_text(F.col("payload")))


def mark_processed(messages: DataFrame, prefix: str = PROCESSED_PREFIX) -> DataFrame:
    """Return a prefixed `message` for every non-null payload."""
    prefixed = F.concat(F.lit(prefix), utf8_text(F.col("payload")))
    return messages.filter(F.col("payload").isNotNull()).select(
        prefixed.alias("message")
    )
