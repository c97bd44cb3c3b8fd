"""Vectorized token counting for byte-level BPE.

The distinct pre-tokens of a batch are stored as one ragged array of symbols. Each iteration merges
the lowest-ranked pair in every pre-token at once. Pre-tokens with no mergeable pair leave the
active set, and their remaining symbols are counted. Token strings are never materialized.
"""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tillflow.llm import arrays
from tillflow.llm.batches import Batches, build_output_schema, map_batches, string_bytes
from tillflow.llm.tokenizer_files import BYTE_TO_UNICODE, LATIN_END, broadcast_tokenizer

# The pre-tokenization pattern used by byte-level tokenizers.
_PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_BATCH_BYTES = 8 * 2**20
_PRE_TOKENS_PER_MERGE = 2**14
_SLOT_BITS = 20


class MergeTable:
    """Lookup table from a symbol pair to its merge rank and merged symbol."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        keys = [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs]
        self._no_rank = len(pairs)
        self._byte_symbols = np.array([vocabulary[char] for char in BYTE_TO_UNICODE])
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )
        self._keys = np.array([*keys, np.iinfo(np.int64).max])
        self._by_key = np.argsort(self._keys)

        slots = arrays.hash_to_slots(self._keys, _SLOT_BITS)
        self._by_slot = np.full(2**_SLOT_BITS, self._no_rank, np.int32)
        self._by_slot[slots] = np.arange(len(slots))
        self._by_slot[np.flatnonzero(np.bincount(slots) > 1)] = -1

    def _ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Return the merge rank of each adjacent pair, using binary search on hash collisions."""
        keys = symbols << 32 | np.roll(symbols, -1)
        ranks = self._by_slot[arrays.hash_to_slots(keys, _SLOT_BITS)]
        collisions = np.flatnonzero(ranks < 0)
        ranks[collisions] = self._by_key[
            np.searchsorted(self._keys, keys[collisions], sorter=self._by_key)
        ]
        return np.where(self._keys[ranks] == keys, ranks, self._no_rank)

    def surviving_symbols(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the BPE token count of each non-empty pre-token, given as bytes and lengths."""
        symbols = self._byte_symbols[data]
        counts = lengths.astype(np.int64)
        active = np.arange(len(lengths))
        while len(active):
            lengths = counts[active]
            offsets = arrays.lengths_to_offsets(lengths)
            ranks = self._ranks(symbols)
            ranks[offsets[1:] - 1] = self._no_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_pair = min_ranks < self._no_rank
            target_ranks = np.repeat(np.where(has_pair, min_ranks, -1), lengths)
            merge_indices = arrays.every_other_in_runs(
                np.flatnonzero(ranks == target_ranks)
            )

            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            keep_mask = target_ranks >= 0
            keep_mask[merge_indices + 1] = False
            symbols = symbols[keep_mask]
            active = active[has_pair]
            counts[active] = arrays.row_sums(keep_mask, lengths)[has_pair]
        return counts


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in options)
        and not any(
            token[flag] for token in definition["added_tokens"] for flag in token_flags
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE without normalisation or prefix space is supported"
        )


def _split_into_chunks(texts: pa.StringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts before each space adjacent to visible ASCII, a guaranteed pre-token boundary."""
    data, offsets = string_bytes(texts)
    is_visible = (data > 32) & (data < 127)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 32) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.diff(np.searchsorted(boundaries, offsets))


class TokenCounter:
    def __init__(self, definition: str):
        parsed = json.loads(definition)
        _check_supported(parsed)
        self._merges = MergeTable(parsed["model"]["vocab"], parsed["model"]["merges"])
        added_tokens = (token["content"] for token in parsed["added_tokens"])
        self._special_strings = sorted(added_tokens, key=len, reverse=True)
        self._cutter = ByteLevel(add_prefix_space=False)

    def _pre_tokens(self, chunk: str) -> list[str]:
        if chunk.isascii() or max(chunk) < LATIN_END:
            return _PRE_TOKEN.findall(chunk)
        return [
            chunk[start:end] for _, (start, end) in self._cutter.pre_tokenize_str(chunk)
        ]

    def _count_chunks(self, chunks: pa.LargeStringArray) -> np.ndarray:
        split_chunks = pa.array(
            map(self._pre_tokens, chunks.to_pylist()), pa.list_(pa.string())
        )
        pre_tokens = split_chunks.flatten().dictionary_encode()
        counts = np.zeros(len(pre_tokens.dictionary), np.int64)
        for start in range(0, len(counts), _PRE_TOKENS_PER_MERGE):
            batch_slice = slice(start, start + _PRE_TOKENS_PER_MERGE)
            data, offsets = string_bytes(pre_tokens.dictionary[batch_slice])
            counts[batch_slice] = self._merges.surviving_symbols(data, np.diff(offsets))
        return arrays.row_sums(
            counts[pre_tokens.indices], split_chunks.value_lengths().to_numpy()
        )

    def _count(self, texts: pa.StringArray, special_tokens: list[str]) -> np.ndarray:
        if special_tokens:
            segments = pc.split_pattern(texts, special_tokens[0])
            sizes = segments.value_lengths().to_numpy()
            counts = self._count(segments.flatten(), special_tokens[1:])
            return arrays.row_sums(counts, sizes) + sizes - 1
        chunks, sizes = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        return arrays.row_sums(
            self._count_chunks(encoded.dictionary)[encoded.indices], sizes
        )

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Count the tokens in each text. Each special token string counts as one token."""
        return self._count(texts.fill_null(""), self._special_strings)


@lru_cache(maxsize=2)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return only the id, `n_bytes` and `n_tokens` of each row, without a shuffle.

    Counts match the `tokenizers` library on the full text, without adding special tokens. Null or
    empty text has 0 bytes and 0 tokens. Rows with null or duplicate ids are counted separately, and
    empty input returns an empty result. Identical pairs are merged from left to right.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _check_supported(json.loads(definition.value))

    def count_batch_tokens(batches: Batches) -> Batches:
        counter = _get_token_counter(definition.value)
        for batch in batches:
            n_bytes = pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64())
            columns = [batch["id"], n_bytes, counter.count(batch["text"])]
            yield pa.record_batch(columns, ["id", "n_bytes", "n_tokens"])

    texts = docs.select(id_column, text_column).toDF("id", "text")
    schema = build_output_schema(texts, ["id"], "n_bytes bigint, n_tokens bigint")
    return map_batches(
        texts, count_batch_tokens, schema, _BATCH_BYTES
    ).withColumnRenamed("id", id_column)
