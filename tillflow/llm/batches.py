"""Helpers for running NumPy code on a DataFrame's Arrow batches."""

import ctypes
import io
import platform
import posixpath
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillflow import storage
from tillflow.llm import arrays

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays take a multiple of the batch size, so this bounds per-task memory usage.
BATCH_BYTES = 2**20

# Spark sends batches of up to 64 MB, and both the JVM and Python worker keep buffers of that size.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 7 * 2**20

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on executors that don't have it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        folders = [("tillflow", resources.files("tillflow"))]
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    folder = storage.new_work_folder(spark, "library")
    path = posixpath.join(folder, f"{posixpath.basename(folder)}.zip")
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def limit_batch_size(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Recursively split batches in half until each fits in `max_bytes` or has a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            mid = batch.num_rows // 2
            yield from limit_batch_size(
                [batch.slice(0, mid), batch.slice(mid)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def replace_invalid_utf8(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 sequences with U+FFFD. Spark strings allow them, but Python's don't."""
    string_columns = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    return df.withColumns({name: F.make_valid_utf8(name) for name in string_columns})


def release_memory() -> None:
    """Return freed memory to the OS. Allocators retain it, and workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, passed as non-empty Arrow batches of bounded size.

    Also sets the session's Arrow batch size limit if it is not already configured.
    """

    def process_partition(batches: Batches) -> Batches:
        yield from func(limit_batch_size(batches, max_bytes))
        release_memory()

    spark = df.sparkSession
    distribute_package(spark)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    return replace_invalid_utf8(df).mapInArrow(process_partition, schema)


def build_output_schema(
    df: DataFrame, columns: list[str], extra_ddl: str
) -> StructType:
    """Build a schema from the given `columns` of `df`, followed by the fields in `extra_ddl`."""
    return StructType(
        [*(df.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    )


def string_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and their boundary offsets."""
    _, offsets, data = strings.buffers()
    offset_type = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    offsets = np.frombuffer(offsets, offset_type)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Hash non-empty strings to 64 bits by summing the hashes of their (position, byte) pairs."""
    data, offsets = string_bytes(strings)
    lengths = np.diff(offsets)
    positions = arrays.concat_ranges(np.ones(len(lengths), np.int64), lengths)
    return np.add.reduceat(
        arrays.mix64((positions << 8 | data).view(np.uint64)), offsets[:-1]
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: ordered word indices into `distinct`, plus per-text word counts."""

    distinct: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null text produces no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    is_blank = pc.equal(pc.binary_length(trimmed), 0)
    if is_blank.true_count:
        trimmed = pc.if_else(is_blank, None, trimmed)
    word_lists = pc.ascii_split_whitespace(trimmed)
    encoded = word_lists.flatten().dictionary_encode()
    counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)
