"""Re-Pair grammar compression of token ids, with random-access decoding.

Re-Pair (Larsson and Moffat, "Off-Line Dictionary-Based Compression", 2000) repeatedly replaces the
most frequent pair of symbols with a new symbol. This implementation replaces many frequent pairs
per pass. When two overlap, the more frequent takes priority, as in the sequential algorithm.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillflow.llm import arrays

# Storing a rule and its length costs four symbols, and each use saves one.
MIN_PAIR_COUNT = 6

# Stop after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.04

_SLOT_BITS = 18


def symbol_type(alphabet_size: int) -> np.dtype:
    """Return uint16 if that leaves at least half of the symbol space for rules, else uint32."""
    return np.dtype("<u2" if alphabet_size <= 2**15 else "<u4")


@dataclass(frozen=True)
class Grammar:
    """A `sequence` of symbols that expands to token ids.

    The lowest symbols are terminals for the ids in `alphabet`. The rest are nonterminals: each maps
    to a row of `rules` (a pair of earlier symbols) and has its decoded length in `expansion_lengths`.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.expansion_lengths]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self._lengths.take(self.sequence))

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """Expand symbols top-down into token ids, using their lengths to compute output offsets."""
        offsets = arrays.lengths_to_offsets(self._lengths[symbols])
        ids = np.empty(offsets[-1], self.alphabet.dtype)
        offsets = offsets[:-1]
        while len(symbols):
            is_rule = symbols >= len(self.alphabet)
            ids[offsets[~is_rule]] = self.alphabet[symbols[~is_rule]]
            left, right = self.rules[symbols[is_rule] - len(self.alphabet)].T
            symbols = np.concatenate([left, right])
            offsets = np.concatenate(
                [offsets[is_rule], offsets[is_rule] + self._lengths[left]]
            )
        return ids

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids in `[start, stop)`, expanding only the symbols that overlap the range."""
        start, stop, _ = slice(start, stop).indices(len(self))
        first = np.searchsorted(self._offsets, start, "right") - 1
        symbols = self.sequence[first : np.searchsorted(self._offsets, stop)].astype(
            np.int64
        )
        is_used = np.zeros(len(self._lengths), bool)
        is_used[symbols] = True
        starts = arrays.lengths_to_offsets(self._lengths * is_used)
        expansions = self._expand(np.flatnonzero(is_used))
        ids = expansions[arrays.concat_ranges(starts[symbols], self._lengths[symbols])]
        return ids[start - self._offsets[first] :][: max(stop - start, 0)]


def _pair_keys(symbols: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer key."""
    size = symbols.itemsize
    return np.ndarray(len(symbols) - 1, f"<u{2 * size}", symbols, strides=size).copy()


def _top_frequent_pairs(keys: np.ndarray, limit: int) -> np.ndarray:
    """Return up to `limit` of the most frequent pairs, in ascending order of frequency."""
    sorted_keys = np.sort(keys)
    lag = MIN_PAIR_COUNT - 1
    frequent_keys = sorted_keys[lag:][sorted_keys[lag:] == sorted_keys[:-lag]]
    run_starts = np.flatnonzero(arrays.run_start_mask(frequent_keys))
    count_order = np.argsort(
        np.diff(run_starts, append=len(frequent_keys)), kind="stable"
    )
    return frequent_keys[run_starts[count_order[-limit:]]]


def _find_non_overlapping_occurrences(
    keys: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and pair indices of non-overlapping occurrences of `pairs`.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    key_bits = 8 * keys.itemsize
    multiplier = keys.dtype.type(int(arrays.GOLDEN_GAMMA) >> (64 - key_bits) | 1)
    hash_table = np.zeros(2**_SLOT_BITS, np.uint16)
    priorities = np.arange(1, len(pairs) + 1, dtype=np.uint16)
    np.maximum.at(hash_table, pairs * multiplier >> (key_bits - _SLOT_BITS), priorities)

    priority = hash_table.take(
        (keys * multiplier >> (key_bits - _SLOT_BITS)).astype(np.intp)
    )
    priority *= np.insert(pairs, 0, 0).take(priority) == keys
    is_local_max = priority > 0
    is_local_max[1:] &= priority[1:] >= priority[:-1]
    is_local_max[:-1] &= priority[:-1] >= priority[1:]
    positions = arrays.every_other_in_runs(np.flatnonzero(is_local_max))
    return positions, priority[positions].astype(np.intp) - 1


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar for a sequence of token ids. The result is deterministic."""
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present).astype("<u4")
    dtype = symbol_type(len(alphabet))
    sequence = (np.cumsum(is_present) - 1).astype(dtype).take(ids)
    rules = np.empty(0, f"<u{2 * dtype.itemsize}")
    lengths = np.ones(len(alphabet), "<u4")

    while len(sequence) > MIN_PAIR_COUNT:
        # Reserve half of the unused symbols for longer phrases in later passes.
        max_pairs = min((np.iinfo(dtype).max + 1 - len(lengths)) // 2, 2**15)
        if not max_pairs:
            break
        keys = _pair_keys(sequence)
        pairs = _top_frequent_pairs(keys, max_pairs)
        positions, pair_indices = _find_non_overlapping_occurrences(keys, pairs)

        symbols = np.zeros(len(pairs), dtype)
        is_new = np.zeros(len(pairs), bool)
        _, known_indices, rule_indices = np.intersect1d(
            pairs, rules, assume_unique=True, return_indices=True
        )
        is_new[pair_indices], is_new[known_indices] = True, False
        symbols[known_indices] = len(alphabet) + rule_indices
        symbols[is_new] = len(lengths) + np.arange(is_new.sum())
        rules = np.concatenate([rules, pairs[is_new]])
        child_lengths = lengths[pairs[is_new].view(dtype)]
        lengths = np.concatenate([lengths, child_lengths[::2] + child_lengths[1::2]])

        sequence[positions] = symbols[pair_indices]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        if len(positions) < MIN_GAIN * len(keep_mask):
            break
    return Grammar(
        alphabet, rules.view(dtype).reshape(-1, 2), lengths[len(alphabet) :], sequence
    )
