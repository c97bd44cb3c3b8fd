"""Append-only file sinks. Each write is committed exactly once to a `batch=<write id>` subfolder.

Unlike Spark's streaming file sink, several of these can be written from one micro-batch, and they
never expose uncommitted files to readers outside Spark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.sinks.base import empty_dataframe

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def batch_folder(path: str, write_id: str) -> str:
    return f"{path}/batch={write_id}"


class AppendTable:
    """An append-only Parquet table with a fixed schema. Extra columns are dropped on write."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.path = path
        self._spark = spark
        self._empty = empty_dataframe(spark, schema)

    def write(self, df: DataFrame, write_id: str) -> None:
        writer = df.to(self._empty.schema).write
        storage.write_once(
            self._spark, batch_folder(self.path, write_id), writer.parquet
        )

    def has(self, write_id: str) -> bool:
        return storage.exists(self._spark, batch_folder(self.path, write_id))

    def read(self) -> DataFrame:
        if not storage.exists(self._spark, self.path):
            return self._empty
        reader = self._spark.read.schema(self._empty.schema)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read_write(self, write_id: str) -> DataFrame:
        """Read the rows written under `write_id`."""
        reader = self._spark.read.schema(self._empty.schema)
        return reader.parquet(batch_folder(self.path, write_id))

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream the table. Without `max_bytes`, a write is never split across micro-batches."""
        storage.make_folder(self._spark, self.path)
        reader = storage.file_stream_reader(self._spark, max_bytes).schema(
            self._empty.schema
        )
        return reader.parquet(self.path, recursiveFileLookup=True)


class TextFolder:
    """A sink that writes a single column to UTF-8 text files, one line per row."""

    def __init__(self, path: str, column: str):
        self.path = path
        self.column = column

    def write(self, df: DataFrame, write_id: str) -> None:
        line = F.col(self.column).cast("string")
        # Readers strip a file's leading BOM, so double it when the first line starts with one.
        is_first_in_partition = F.monotonically_increasing_id() == F.shiftleft(
            F.spark_partition_id().cast("bigint"), 33
        )
        escaped_line = F.when(
            is_first_in_partition & line.startswith(BYTE_ORDER_MARK),
            F.concat(F.lit(BYTE_ORDER_MARK), line),
        ).otherwise(line)
        writer = df.select(escaped_line).write
        storage.write_once(
            df.sparkSession, batch_folder(self.path, write_id), writer.text
        )
