"""Column expressions for timestamps. All use UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.numbers import floor_div
from tillflow.functions.text import matches_fully

# Timestamp formats used in topics, CSV files and audit logs.
_MONTH_TO_SECOND = r"-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
ISO_TIME = rf"[0-9]{{4}}{_MONTH_TO_SECOND}(?:\.[0-9]{{1,9}})?Z"
MISSCALED_TIME = rf"\+[0-9]{{5}}{_MONTH_TO_SECOND}Z"
EPOCH_SECONDS = r"[0-9]{1,10}"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def add_duration(time: Column, duration: timedelta) -> Column:
    """Add a fixed duration. Interval arithmetic would depend on DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def window_start(time: Column, size: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of length `size` containing `time`."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(size)))
    )


def utc_date(time: Column) -> Column:
    epoch_days = floor_div(F.unix_micros(time), to_micros(timedelta(days=1)))
    return F.date_from_unix_date(epoch_days.cast("int"))


def week_start_date(date: Column) -> Column:
    return F.date_sub(date, F.weekday(date))


def iso_time(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DDThh:mm:ss[.fraction]Z` timestamp, truncated to microseconds."""
    return F.when(matches_fully(text, ISO_TIME), text.try_cast("timestamp"))


def iso_or_epoch_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or Unix epoch seconds of up to ten digits."""
    from_seconds = F.timestamp_seconds(text.try_cast("bigint"))
    return F.when(matches_fully(text, EPOCH_SECONDS), from_seconds).otherwise(
        iso_time(text)
    )


def is_misscaled_time(text: Column) -> Column:
    """Check for a five-digit year, caused by interpreting epoch milliseconds as seconds."""
    return matches_fully(text, MISSCALED_TIME)


def iso_or_repaired_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. If misscaled, reinterpret its epoch seconds as milliseconds."""
    repaired = F.timestamp_millis(F.unix_seconds(text.try_cast("timestamp")))
    return F.when(is_misscaled_time(text), repaired).otherwise(iso_time(text))


def iso_text(time: Column) -> Column:
    """Format as ISO 8601 with the fewest fractional digits (0, 3 or 6) that preserve the value."""
    epoch_micros = F.unix_micros(time)

    def format_field(unit: timedelta, modulus: int) -> Column:
        value = F.pmod(floor_div(epoch_micros, to_micros(unit)), F.lit(modulus))
        return F.lpad(value.cast("string"), len(str(modulus - 1)), "0")

    time_of_day = F.concat_ws(
        ":",
        format_field(timedelta(hours=1), 24),
        format_field(timedelta(minutes=1), 60),
        format_field(timedelta(seconds=1), 60),
    )
    fraction = F.when(
        epoch_micros % 1_000 != 0, format_field(timedelta(microseconds=1), 1_000_000)
    ).when(
        epoch_micros % 1_000_000 != 0, format_field(timedelta(milliseconds=1), 1_000)
    )
    date = utc_date(time).cast("string")
    return F.concat(
        date, F.lit("T"), F.concat_ws(".", time_of_day, fraction), F.lit("Z")
    )
