"""Tokenization, filtering, routing and counting for rows with a `line` text column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import floor_div, integer, is_number
from tillflow.functions.text import trimmed, utf16_length, strip_trailing_commas
from tillflow.operators.columns import with_columns_evaluated_once
from tillflow.operators.skew import estimate_task_count

SHORT_TOKEN_LENGTH = 3
MIN_PIECE_ROWS = 1_000


def tokenize(line: Column) -> Column:
    """Split a line on commas and trim each token.

    Trailing empty tokens are dropped before trimming, but an empty line yields one empty token.
    """
    stripped = strip_trailing_commas(line)
    tokens = F.when((stripped != "") | (line == ""), F.split(stripped, ",")).otherwise(
        F.array()
    )
    return F.transform(tokens, trimmed)


def is_word(token: Column) -> Column:
    """Check whether a token is non-numeric and longer than three UTF-16 code units."""
    is_long = (F.length(token) > SHORT_TOKEN_LENGTH) | (
        utf16_length(token) > SHORT_TOKEN_LENGTH
    )
    return is_long & ~is_number(token)


def explode_tokens(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(tokenize(F.col("line"))).alias("token"))


def explode_words(lines: DataFrame) -> DataFrame:
    """Return one `token` row per word occurrence."""
    return explode_tokens(lines).filter(is_word(F.col("token")))


def word_frequencies(lines: DataFrame) -> DataFrame:
    """Count each word's occurrences as `total`, and the lines containing it as `line_count`."""
    # Append each line's distinct tokens to its full token list so one aggregation counts both.
    tokenized = lines.select(tokenize(F.col("line")).alias("tokens")).select(
        F.size("tokens").alias("occurrences"),
        F.concat("tokens", F.array_distinct("tokens")).alias("tokens"),
    )
    is_occurrence = F.col("index") < F.col("occurrences")
    return (
        tokenized.select(
            "occurrences", F.posexplode_outer("tokens").alias("index", "token")
        )
        .filter(is_word(F.col("token")))
        .groupBy("token")
        .agg(
            F.count_if(is_occurrence).alias("total"),
            F.count_if(~is_occurrence).alias("line_count"),
        )
    )


def route_by_parity(lines: DataFrame) -> DataFrame:
    """Add each line's 32-bit `number`, its even or odd `route`, and a `reason` if parsing fails."""
    number = F.col("number")
    return with_columns_evaluated_once(
        lines, number=integer(F.col("line"), "int")
    ).withColumns(
        {
            "route": F.when(number % 2 == 0, "even").otherwise("odd"),
            "reason": F.when(number.isNull(), "bad_integer"),
        }
    )


def explode_crossed_thresholds(counters: DataFrame, interval: int) -> DataFrame:
    """Emit one row per multiple of `interval` that a counter crossed, as `reached`.

    Each input row records that a counter increased by `added` to `total`. This expands
    pre-aggregated counts into what a row-by-row counter would have emitted. Large ranges are first
    split into chunks for parallelism. The chunk size is about the square root of the range length,
    so neither exploded array gets large.
    """
    first = F.col("_first")
    last = F.col("_last")
    chunk_size = F.col("_piece")
    chunks = (
        counters.withColumns(
            {
                "_first": floor_div(F.col("total") - F.col("added"), interval) + 1,
                "_last": floor_div(F.col("total"), interval),
            }
        )
        .filter(first <= last)
        .withColumn(
            "_piece", F.greatest(F.ceil(F.sqrt(last - first)), F.lit(MIN_PIECE_ROWS))
        )
        .withColumn("_first", F.explode(F.sequence(first, last, chunk_size)))
    )
    multiples = F.sequence(first, F.least(first + chunk_size - 1, last))
    total_added = counters.agg(F.sum("added")).first()[0] or 0
    return (
        chunks.repartition(
            estimate_task_count(counters.sparkSession, total_added // interval),
            *chunks.columns,
        )
        .withColumn("reached", F.explode(multiples))
        .select(*counters.columns, (F.col("reached") * interval).alias("reached"))
    )
