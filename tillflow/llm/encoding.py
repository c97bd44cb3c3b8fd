"""Batch text encoding with the `tokenizers` library.

A tokenizer that drops whitespace encodes each word independently, and most words in a corpus recur.
For such tokenizers, each word's token ids are cached in a fixed-size table to avoid re-encoding it.
"""

import codecs
import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tillflow.llm import arrays
from tillflow.llm.batches import string_bytes
from tillflow.llm.tokenizer_files import BYTE_TO_UNICODE, LATIN_END

# Preprocessing steps of word-level BPE tokenizers, as they appear in the tokenizer JSON.
_WORD_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PIECE},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A cache entry is 32 bytes: a word of up to 15 bytes, its length, its id count, and up to 7 ids.
_MAX_WORD_BYTES, _MAX_WORD_IDS = 15, 7
_ENTRY_FIELDS = 16
_COUNT_FIELD = 8
_FIRST_ID_FIELD = 9
_TABLE_BITS = 20

_LOW_MASKS = np.array([2 ** (8 * min(size, 8)) - 1 for size in range(17)], np.uint64)
_HIGH_MASKS = np.array(
    [2 ** (8 * min(max(size - 8, 0), 7)) - 1 for size in range(17)], np.uint64
)
_BYTE_DECODING_TABLE = "".join(
    chr(b) if chr(b) in " \n" else char for b, char in enumerate(BYTE_TO_UNICODE)
)

RaggedArray = tuple[np.ndarray, np.ndarray]


def _to_ragged_array(rows: list[list[int]]) -> RaggedArray:
    counts = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.uint32), counts


class TextEncoder:
    """Encodes each full text with the underlying tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        """Return the flattened token ids and the token count per text. Nulls have no tokens."""
        return _to_ragged_array([self._ids(text or "") for text in texts.to_pylist()])


class CachedWordEncoder(TextEncoder):
    """Caches token ids per word and calls the tokenizer only on cache misses."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._table = np.zeros((2**_TABLE_BITS, 4), np.uint64)
        self._pieces = regex.compile(f"{_WORD_PIECE}|\n")
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        fallback_patterns = [
            f"[{LATIN_END}-\U0010ffff]",
            *(re.escape(token.content) for token in added_tokens),
        ]
        self._odd_pattern = "|".join(fallback_patterns)

    def _encode_words(self, words: pa.LargeStringArray) -> RaggedArray:
        """Encode words that each end in a separator.

        Latin words go directly to the BPE model, at a quarter of the cost of the preprocessing
        steps, which track the original offset of every character.
        """
        needs_fallback = pc.match_substring_regex(words, self._odd_pattern)
        data, _ = string_bytes(pc.if_else(needs_fallback, "\n", words))
        pieces = self._pieces.findall(
            data.tobytes().decode().replace(" ", "\n").lower()
        )
        byte_level_text, _ = codecs.charmap_decode(
            " ".join(pieces).encode(), "strict", _BYTE_DECODING_TABLE
        )
        tokenize = self._tokenizer.model.tokenize
        rows = [
            [token.id for piece in word.split() for token in tokenize(piece)]
            for word in byte_level_text.split("\n")[:-1]
        ]
        for index in np.flatnonzero(needs_fallback):
            rows[index] = self._ids(words[index].as_py())
        return _to_ragged_array(rows)

    def _remember(
        self, keys: np.ndarray, slots: np.ndarray, encoded: RaggedArray
    ) -> None:
        ids, counts = encoded
        cacheable = np.flatnonzero(
            (counts <= _MAX_WORD_IDS) & (keys[:, 1] >> 56 <= _MAX_WORD_BYTES)
        )
        cacheable = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        fields = self._table.view(np.uint16).ravel()
        entry_starts = slots[cacheable] * _ENTRY_FIELDS
        self._table[slots[cacheable], :2] = keys[cacheable]
        fields[entry_starts + _COUNT_FIELD] = counts[cacheable]
        source_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(counts)[cacheable], counts[cacheable]
        )
        fields[
            arrays.concat_ranges(entry_starts + _FIRST_ID_FIELD, counts[cacheable])
        ] = ids[source_indices]

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_offsets = string_bytes(
            pc.binary_join_element_wise(texts.fill_null(""), empty, space)
        )
        word_offsets = np.insert(np.flatnonzero((data == 32) | (data == 10)) + 1, 0, 0)
        starts = word_offsets[:-1]
        sizes = np.minimum(np.diff(word_offsets) - 1, _MAX_WORD_BYTES + 1)
        uint64_windows = np.ndarray(
            len(data) + 8, "<u8", np.pad(data, (0, 16)), strides=1
        )
        key_low = uint64_windows[starts] & _LOW_MASKS[sizes]
        key_high = (
            uint64_windows[starts + 8] & _HIGH_MASKS[sizes]
            | sizes.view(np.uint64) << 56
        )

        slots = arrays.hash_to_slots(arrays.mix64(key_low) + key_high, _TABLE_BITS)
        entries = self._table.take(slots, axis=0)
        cache_misses = np.flatnonzero(
            (entries[:, 0] != key_low) | (entries[:, 1] != key_high)
        )
        words = pa.LargeStringArray.from_buffers(
            len(starts), *map(pa.py_buffer, (word_offsets, data))
        )
        new_words = words.take(cache_misses).dictionary_encode()
        new_ids, new_counts = self._encode_words(new_words.dictionary)
        codes = new_words.indices.to_numpy()
        new_positions = np.empty(len(new_counts), np.int64)
        new_positions[codes] = cache_misses
        keys = np.column_stack([key_low[new_positions], key_high[new_positions]])
        self._remember(keys, slots[new_positions], (new_ids, new_counts))

        fields = entries.view(np.uint16)
        counts = fields[:, _COUNT_FIELD].astype(np.int64)
        id_starts = np.arange(_FIRST_ID_FIELD, fields.size, _ENTRY_FIELDS)
        counts[cache_misses] = new_counts[codes]
        id_starts[cache_misses] = (
            fields.size + arrays.lengths_to_offsets(new_counts)[codes]
        )
        id_buffer = np.concatenate([fields.ravel(), new_ids.astype(np.uint16)])
        words_per_text = np.diff(np.searchsorted(word_offsets, text_offsets))
        return id_buffer[arrays.concat_ranges(id_starts, counts)], arrays.row_sums(
            counts, words_per_text
        )


def _supports_word_encoding(definition: dict) -> bool:
    added_tokens = definition["added_tokens"]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and definition["model"]["type"] == "BPE"
        and not definition["model"]["dropout"]
        and max(
            [*definition["model"]["vocab"].values(), *(t["id"] for t in added_tokens)]
        )
        < 2**16
        and not any(
            t["normalized"] or re.search(r"\s", t["content"]) for t in added_tokens
        )
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    encoder_cls = (
        CachedWordEncoder
        if _supports_word_encoding(json.loads(definition))
        else TextEncoder
    )
    return encoder_cls(definition)
