"""Log-structured Parquet tables that a job can read and update, as plain Parquet has no `MERGE`.

Each write creates a versioned folder. A replayed write is detected by its ID and skipped, and
reading with `before=write_id` returns the snapshot preceding that write. Together these make a
micro-batch idempotent. A table supports only one writer at a time.

Files are sorted by a hash bucket of the lookup key and use small pages. Lookups push a bucket
filter down to the scan, so Parquet's indexes skip the rest of the table.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tillflow import storage
from tillflow.operators.skew import semi_join
from tillflow.sinks.base import empty_dataframe, retry_upsert

# Tiered compaction: every 8th write merges the previous 7, every 64th the previous 63, and so on.
# This keeps both the number of folders per read and write amplification low.
COMPACT_EVERY = 8

NUM_BUCKETS = 2**20

# Parquet skips pages only for IN lists up to this threshold, and each value nests the filter one
# level deeper. A lookup with more buckets would hit many pages anyway, so it does a full scan.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
MAX_PUSHDOWN_BUCKETS = 500

_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary#_bucket": "false",
}
_FOLDER_NAME_PATTERN = re.compile(r"\d{10}-\d{10}-.+")


class _Write(NamedTuple):
    """A folder containing the merged result of versions `first` through `last`."""

    last: int
    first: int
    id: str

    @classmethod
    def of(cls, folder_name: str) -> "_Write":
        last, first, write_id = folder_name.split("-", 2)
        return cls(int(last), int(first), write_id)

    @property
    def folder_name(self) -> str:
        return f"{self.last:010d}-{self.first:010d}-{self.id}"


def _active_writes(writes: Sequence[_Write]) -> list[_Write]:
    """Return the writes that have not been superseded by a compaction or overwrite."""
    active: list[_Write] = []
    for write in writes:
        active = [previous for previous in active if previous.last < write.first] + [
            write
        ]
    return active


def _compaction_span(version: int) -> int:
    return (
        1
        if version % COMPACT_EVERY
        else COMPACT_EVERY * _compaction_span(version // COMPACT_EVERY)
    )


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders that are no longer needed to read the table or replay its last write."""
    names = [
        name
        for name in storage.list_visible_names(spark, path)
        if _FOLDER_NAME_PATTERN.fullmatch(name)
    ]
    writes = list(map(_Write.of, names))
    retained = {*_active_writes(writes), *_active_writes(writes[:-1])}
    return [f"{path}/{write.folder_name}" for write in writes if write not in retained]


class LogTable:
    """Table where each write appends rows. Lookups that include `lookup_key` use data skipping."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, lookup_key: str | None = None
    ):
        self.path = path
        self._spark = spark
        self._lookup_key = lookup_key
        self._empty = empty_dataframe(spark, f"{schema}, _write bigint, _bucket int")
        self._folders = storage.TrackedFolders(spark)

    def read(self, before: str | None = None) -> DataFrame:
        return self._resolve(self._found_by(before))

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows that match `keys_df`, using a semi join on all of its columns.

        If its first column is a timestamp, data older than that column's minimum is skipped.
        """
        writes = self._found_by(before)
        if not writes:
            return self._resolve(writes)
        df = self._scan(writes)
        first_field = keys_df.schema[0]
        if first_field.dataType == TimestampType():
            df = df.filter(
                F.col(first_field.name) >= keys_df.agg(F.min(first_field.name)).scalar()
            )
        if self._lookup_key in keys_df.columns:
            df = df.filter(self._in_buckets_of(keys_df))
        return self._resolve(writes, semi_join(df, keys_df))

    def is_new(self, before: str | None = None) -> bool:
        return not self._found_by(before)

    def write(self, df: DataFrame, write_id: str, keep: Column | None = None) -> None:
        """Append `df`. Existing rows that don't satisfy `keep` are dropped during compaction."""
        writes = self._writes()
        version = writes[-1].last + 1 if writes else 1
        to_compact = [
            write
            for write in _active_writes(writes)
            if write.last > version - _compaction_span(version)
        ]
        new_write = _Write(
            version, to_compact[0].first if to_compact else version, write_id
        )
        if to_compact:
            old_df = (
                self._scan(to_compact)
                if keep is None
                else self._scan(to_compact).filter(keep)
            )
            df = self._resolve(
                [*to_compact, new_write],
                self._numbered(df, new_write).unionByName(old_df),
            )
            if self._lookup_key:
                df = df.withColumn("_bucket", self._bucket()).hint(
                    "rebalance", "_bucket"
                )
        self._commit(df, new_write, writes)

    def replace(self, df: DataFrame, write_id: str) -> None:
        """Overwrite the table with `df`."""
        writes = self._writes()
        self._commit(
            df, _Write(writes[-1].last + 1 if writes else 1, 1, write_id), writes
        )

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with `df`, unless it has already been written to."""
        if self.is_new():
            self.replace(df, "seed")

    def _commit(self, df: DataFrame, new_write: _Write, history: list[_Write]) -> None:
        if any(write.id == new_write.id for write in history):
            return
        df = self._numbered(df, new_write)
        if self._lookup_key:
            df = df.sortWithinPartitions("_bucket")
        writer = df.write.options(**_PARQUET_WRITE_OPTIONS)
        retry_upsert(
            lambda: self._folders.write(self._folder(new_write), writer.parquet)
        )
        # Retain the previous snapshot for replays of this write and for in-flight readers.
        self._folders.discard_all_but(
            set(map(self._folder, [*_active_writes(history), new_write]))
        )

    def _bucket(self) -> Column:
        if self._lookup_key is None:
            return F.lit(0)
        key = F.col(self._lookup_key).cast(
            self._empty.schema[self._lookup_key].dataType
        )
        return F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS)).cast("int")

    def _in_buckets_of(self, keys_df: DataFrame) -> Column:
        bucket_rows = (
            keys_df.select(self._bucket()).distinct().take(MAX_PUSHDOWN_BUCKETS + 1)
        )
        if not bucket_rows or len(bucket_rows) > MAX_PUSHDOWN_BUCKETS:
            return F.lit(bool(bucket_rows))
        if self._spark.conf.get(_IN_FILTER_THRESHOLD_SETTING, None) is None:
            self._spark.conf.set(_IN_FILTER_THRESHOLD_SETTING, MAX_PUSHDOWN_BUCKETS)
        buckets = ", ".join(str(bucket) for (bucket,) in bucket_rows)
        # Rows stored with a null bucket could match any key, so they can't be skipped.
        return F.expr(f"_bucket IN ({buckets}) OR _bucket IS NULL")

    def _numbered(self, df: DataFrame, write: _Write) -> DataFrame:
        versioned_df = df.withColumns(
            {"_write": F.lit(write.last), "_bucket": self._bucket()}
        )
        return versioned_df.to(self._empty.schema)

    def _folder(self, write: _Write) -> str:
        return f"{self.path}/{write.folder_name}"

    def _writes(self) -> list[_Write]:
        return [
            _Write.of(name)
            for name in storage.list_visible_names(self._spark, self.path)
        ]

    def _found_by(self, write_id: str | None) -> list[_Write]:
        writes = self._writes()
        return _active_writes(
            writes[:-1] if writes and writes[-1].id == write_id else writes
        )

    def _scan(self, writes: Sequence[_Write]) -> DataFrame:
        if not writes:
            return self._empty
        return self._spark.read.schema(self._empty.schema).parquet(
            *map(self._folder, writes)
        )

    def _resolve(
        self, writes: Sequence[_Write], df: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(writes) if df is None else df
        return (self._settle(df) if len(writes) > 1 else df).drop("_write", "_bucket")

    def _settle(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple writes. The default implementation keeps all of them."""
        return df


class KeyedTable(LogTable):
    """Table with upsert semantics: a write replaces all existing rows for the keys it contains."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema, lookup_key=keys[0])
        self.keys = list(keys)

    def read_unsettled(self, before: str | None = None) -> DataFrame:
        """Read without deduplicating, which avoids a shuffle but may include superseded rows."""
        return self._scan(self._found_by(before)).drop("_write", "_bucket")

    def _settle(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_write"))
        )
        return (
            df.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")
        )
