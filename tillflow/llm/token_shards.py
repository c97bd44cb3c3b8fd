"""Write and read a corpus as grammar-compressed token ids.

A store is a directory with two Parquet tables. `shards` has one row per shard, a sequence of whole
documents sorted by id: their `doc_ids` and `doc_lengths`, and the four arrays of a `repair.Grammar`
as little-endian bytes. Each task writes one partition (`part`), and `start_in_part` is a shard's
token offset within it. `parts` holds each partition's global token offset. It is written last, so
it also serves as the store's completion marker.
"""

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm import arrays, repair
from tillflow.llm.batches import Batches, map_batches
from tillflow.llm.encoding import encoder_for
from tillflow.llm.tokenizer_files import broadcast_tokenizer

SHARD_SCHEMA = """
    part bigint, start_in_part bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint,
    doc_ids array<bigint>, doc_lengths array<bigint>,
    alphabet binary, rules binary, expansion_lengths binary, sequence binary
"""

# Small row groups limit reader and writer memory usage and let lookups skip most shards.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_EncodedDocuments = tuple[pa.Array, np.ndarray, np.ndarray]


def _group_into_shards(
    batches: Iterator[_EncodedDocuments], shard_tokens: int
) -> Iterator[_EncodedDocuments]:
    """Group whole documents into shards, flushing each once it has at least `shard_tokens`."""

    def concat_chunks(chunks: list[_EncodedDocuments]) -> _EncodedDocuments:
        doc_ids, lengths, token_ids = zip(*chunks)
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )

    buffer, tokens_needed = [], shard_tokens
    for doc_ids, lengths, token_ids in batches:
        while len(token_ids) >= tokens_needed:
            n_docs = int(np.searchsorted(np.cumsum(lengths), tokens_needed)) + 1
            size = lengths[:n_docs].sum()
            yield concat_chunks(
                [*buffer, (doc_ids[:n_docs], lengths[:n_docs], token_ids[:size])]
            )
            doc_ids, lengths, token_ids = (
                doc_ids[n_docs:],
                lengths[n_docs:],
                token_ids[size:],
            )
            buffer, tokens_needed = [], shard_tokens
        if len(doc_ids):
            buffer.append((doc_ids, lengths, token_ids))
            tokens_needed -= len(token_ids)
    if buffer:
        yield concat_chunks(buffer)


def _build_shard_row(
    partition_id: int, start: int, documents: _EncodedDocuments
) -> pa.RecordBatch:
    doc_ids, lengths, token_ids = documents
    grammar = repair.compress(token_ids)
    list_offsets = [0, len(doc_ids)]
    return pa.record_batch(
        {
            "part": [partition_id],
            "start_in_part": [start],
            "n_tokens": [len(token_ids)],
            "first_doc_id": pa.repeat(pc.min(doc_ids), 1),
            "last_doc_id": pa.repeat(pc.max(doc_ids), 1),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_lengths": pa.ListArray.from_arrays(list_offsets, lengths),
            "alphabet": [grammar.alphabet.tobytes()],
            "rules": [grammar.rules.tobytes()],
            "expansion_lengths": [grammar.expansion_lengths.tobytes()],
            "sequence": [grammar.sequence.tobytes()],
        }
    )


def _deserialize_grammar(shard: dict) -> repair.Grammar:
    alphabet = np.frombuffer(shard["alphabet"], "<u4")
    dtype = repair.symbol_type(len(alphabet))
    return repair.Grammar(
        alphabet,
        np.frombuffer(shard["rules"], dtype).reshape(-1, 2),
        np.frombuffer(shard["expansion_lengths"], "<u4"),
        np.frombuffer(shard["sequence"], dtype),
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(posixpath.join(path, "shards"))


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_tokens: int = 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each full text, append `eos_token_id`, and write to the new directory `path`.

    Documents are sorted by integer id, ascending with nulls first. Rows with duplicate ids are all
    written, ordered by a hash of their text. Null or empty text is encoded as just `eos_token_id`,
    a text longer than `shard_tokens` produces an oversized shard, and empty input produces an empty
    store. No other columns are stored.
    """
    if shard_tokens < 1:
        raise ValueError("shard_tokens must be positive")
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)

    def encode_batches(batches: Batches) -> Iterator[_EncodedDocuments]:
        for batch in batches:
            token_ids, counts = encoder_for(definition.value).encode(batch["text"])
            token_ids = np.insert(
                token_ids.astype(np.uint32), np.cumsum(counts), eos_token_id
            )
            yield batch["id"], counts + 1, token_ids

    def build_shards(batches: Batches) -> Batches:
        start = 0
        for documents in _group_into_shards(encode_batches(batches), shard_tokens):
            yield _build_shard_row(TaskContext.get().partitionId(), start, documents)
            start += len(documents[-1])

    texts = docs.select(F.col(id_column).cast("bigint"), text_column).toDF("id", "text")
    sort_keys = [F.col("id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = map_batches(sorted_texts, build_shards, SHARD_SCHEMA)
    shards.write.options(**_PARQUET_OPTIONS).parquet(posixpath.join(path, "shards"))

    # This global window and the reader's broadcast stay small: one row per shuffle partition.
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    parts = sizes.select(
        "part", F.zeroifnull(F.sum("size").over(preceding)).alias("part_start")
    )
    parts.write.parquet(posixpath.join(path, "parts"))


def read_token_shards(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each stored document, without a shuffle.

    `start` is the document's global token offset, and `ids` are little-endian unsigned 32-bit
    integers. If the inclusive `id_range` is given, only overlapping shards are read, and only
    documents in that range are decompressed.
    """

    def decode_shards(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            doc_ids = pa.array(shard["doc_ids"], pa.int64())
            start, end = 0, len(doc_ids)
            if id_range is not None:
                non_null_ids = doc_ids.drop_null().to_numpy()
                start = doc_ids.null_count + np.searchsorted(non_null_ids, id_range[0])
                end = doc_ids.null_count + np.searchsorted(
                    non_null_ids, id_range[1], "right"
                )
            if start >= end:
                continue
            offsets = arrays.lengths_to_offsets(np.array(shard["doc_lengths"]))[
                start : end + 1
            ]
            token_ids = _deserialize_grammar(shard).decode(offsets[0], offsets[-1])
            byte_offsets = ((offsets - offsets[0]) * token_ids.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": shard["part_start"]
                    + shard["start_in_part"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
                }
            )

    shards = _read_shards(spark, path)
    if id_range is not None:
        min_id, max_id = id_range
        shards = shards.filter(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
    parts = spark.read.parquet(posixpath.join(path, "parts"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(shards.join(F.broadcast(parts), "part"), decode_shards, schema)
