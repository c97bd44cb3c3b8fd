"""Hot key detection and skew-aware joins.

A slice is a portion of the input sized for one task. Hot keys, which span more than one slice, are
detected from a small sample. The sample only affects partitioning, so an unrepresentative one can
hurt performance but never changes the result.
"""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.threads import run_concurrently

MIN_SLICE_ROWS_SETTING = "spark.tillflow.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32

# Caps the hot key metadata that is collected or broadcast, regardless of input size.
MAX_SLICES = 65_536

MAX_BROADCAST_KEY_BYTES = 32 * 2**20
_BYTES_PER_KEY_ROW = 16

# Maximum number of 64-bit words in a key bitmap: 16 MB including the word indexes.
BITMAP_WORDS = 2**20


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def array_literal(values: Sequence, sql_type: str) -> Column:
    """Build an array literal in a single JVM call; `lit` would need one per element."""
    return F.from_json(F.lit(json.dumps(values)), sql_type)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks for a row count, capped at the shuffle partition count."""
    return min(shuffle_partitions(spark), rows // _min_slice_rows(spark) + 1)


def sample_slices(rows: DataFrame) -> tuple[DataFrame, int] | None:
    """Return a sample and its row count per slice, or None if the input fits in one slice."""
    min_rows = _min_slice_rows(rows.sparkSession)
    row_count = rows.count()
    if row_count <= min_rows:
        return None
    num_slices = min(
        shuffle_partitions(rows.sparkSession) * SLICES_PER_PARTITION, MAX_SLICES // 2
    )
    rows_per_slice = max(min_rows, row_count // num_slices)
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    return (
        rows.sample(fraction=samples_per_slice / rows_per_slice, seed=0),
        samples_per_slice,
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its estimated slice count, largest first."""
    sample_result = sample_slices(rows.select(*keys))
    if sample_result is None:
        return {}
    sample, samples_per_slice = sample_result
    key_sizes = sample.groupBy(key_hash(keys)).agg(
        F.ceil(F.count("*") / samples_per_slice).alias("slices")
    )
    hot = key_sizes.filter(F.col("slices") > 1).take(MAX_SLICES)
    return dict(sorted(hot, key=lambda row: -row.slices))


def slice_count(hot: dict[int, int], keys: Sequence[str]) -> Column:
    """Look up the slice count for a row's key in the result of `hot_keys`, defaulting to 1."""
    if not hot:
        return F.lit(1)
    slices_by_hash = F.map_from_arrays(
        array_literal(list(hot), "array<bigint>"),
        array_literal(list(hot.values()), "array<int>"),
    )
    hashed_key = key_hash(keys)
    return F.when(hashed_key.isin(list(hot)), slices_by_hash[hashed_key]).otherwise(1)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hot_keys: dict[int, int],
    right_hot_keys: dict[int, int],
    how: str,
) -> DataFrame:
    """Join with salting on both sides to distribute each hot key across tasks.

    Each side's rows are salted across its own slices and replicated to all of the other side's, so
    every matching pair is produced exactly once.
    """
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, list(keys), how)
    salt_counts = {
        "_left": slice_count(left_hot_keys, keys),
        "_right": slice_count(right_hot_keys, keys),
    }

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        # Derive the salt from the row's values so partitioning is deterministic on task retries.
        salt = F.pmod(F.hash(*rows.columns), salt_counts[salt_col])
        other_salts = F.explode(F.sequence(F.lit(0), salt_counts[other_salt_col] - 1))
        return rows.select("*", salt.alias(salt_col), other_salts.alias(other_salt_col))

    left = add_salt(left, "_left", "_right")
    right = add_salt(right, "_right", "_left")
    return left.join(right, [*keys, *salt_counts], how).drop(*salt_counts)


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames, either of which may have hot keys."""
    detection_tasks = [partial(hot_keys, side, keys) for side in (left, right)]
    left_hot_keys, right_hot_keys = run_concurrently(left.sparkSession, detection_tasks)
    return _salted_join(left, right, keys, left_hot_keys, right_hot_keys, "inner")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join rows that may have hot keys to a lookup table with one row per key."""
    return _salted_join(rows, lookup, keys, hot_keys(rows, keys), {}, how)


def bitmap_prefilter(
    rows: DataFrame, filter_keys: DataFrame, words: int = BITMAP_WORDS
) -> DataFrame:
    """Drop most rows with no match in `filter_keys`, without shuffling `rows`.

    This is a single-hash Bloom filter, so matching rows are never dropped. Each key sets one bit in
    a bitmap of `words` words, and only the bitmap is broadcast, regardless of the number of keys.
    At the default size, the false positive rate is about 1.5% per million keys.
    """
    # Cast to matching types, since equal numbers of different types hash differently.
    hashed_key = F.xxhash64(
        *(F.col(key).cast(dict(rows.dtypes)[key]) for key in filter_keys.columns)
    )
    word_index = F.shiftrightunsigned(hashed_key, 6) % words
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), hashed_key.bitwiseAND(63).cast("int")
    )
    bitmap = filter_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def semi_join(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Keep the rows that match a row of `filter_keys` on all of its columns.

    The size of `filter_keys` is estimated first. If small, it is broadcast to avoid shuffling
    `rows`; Spark cannot plan this in time for a micro-batch from a source without statistics.
    Otherwise only candidate matches are shuffled, which for a state table is a small fraction.
    """
    keys = filter_keys.columns
    key_string = F.struct(*keys).cast("string")
    size_bytes = filter_keys.agg(
        F.sum(F.octet_length(key_string) + _BYTES_PER_KEY_ROW)
    ).first()[0]
    if size_bytes is None:
        return rows.limit(0)
    if size_bytes <= MAX_BROADCAST_KEY_BYTES:
        return rows.join(F.broadcast(filter_keys.distinct()), keys, "left_semi").select(
            rows.columns
        )
    candidates = bitmap_prefilter(rows, filter_keys)
    hot = hot_keys(rows, keys)
    return _salted_join(
        candidates, filter_keys.distinct(), keys, hot, {}, "inner"
    ).select(rows.columns)
