"""Corpus table schemas, and helpers for reading, keying and joining DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

MAX_BROADCAST_ROWS = 1_000_000

_MIN_TASK_BYTES = 2**20
_MAX_REPARTITION_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning small tables with few files to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    size_bytes = storage.get_size_bytes(spark, path)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if size_bytes <= _MAX_REPARTITION_BYTES and len(df.inputFiles()) < n_partitions:
        return df.repartition(n_partitions)
    return df


def assign_fold(row_id: Column, n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the id as a string. Null ids hash as the empty string."""
    return (
        F.crc32(F.coalesce(row_id.cast("string"), F.lit("")).cast("binary")) % n_folds
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key that works even when the id is null or shared by different texts."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct expression into columns, replacing any with the same names.

    The struct is wrapped in `explode` so that Catalyst can't recompute it for downstream filters.
    """
    temp_col = unique_column_name(df, "fields")
    with_struct = df.select("*", F.explode(F.array(struct)).alias(temp_col))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow numeric lookup table, and broadcast it if its row count is small."""
    materialized = storage.materialize(df, label)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def anti_join(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose `key` is in `excluded_keys`. A small key set is broadcast, avoiding a shuffle."""
    temp_col = unique_column_name(df, "unwanted")
    excluded_keys = materialize_lookup(
        excluded_keys.toDF(temp_col).distinct(), "unwanted"
    )
    return df.join(excluded_keys, key == F.col(temp_col), "left_anti")
