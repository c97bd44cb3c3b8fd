"""Weighted shingle sets and their DartMinHash signatures.

Based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element's weight
axis is split into the regions [0, 1), [1, 2), [2, 4) and so on. Each region generates random points
(darts) whose ranks follow a Poisson process with a rate equal to the region's width. Ranks and
positions are derived from hashes, so all sets share the same darts. A dart hits a set if its
position is below the element's weight. Each dart is assigned to one signature coordinate, which
stores its minimum-rank hit. Two sets then match in each coordinate independently, with probability
equal to their weighted Jaccard similarity. The cost is one dart per element plus about `k ln k`
for `k` coordinates, rather than their product.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm import arrays
from tillflow.llm.batches import hash_strings, split_words

_NO_DART = np.iinfo(np.uint64).max
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class WeightedSets:
    """Weighted sets as a ragged array with row lengths `sizes` and `elements` sorted per set."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def totals(self) -> np.ndarray:
        return arrays.row_sums(self.weights, self.sizes)

    def take(self, indices: np.ndarray) -> "WeightedSets":
        positions = arrays.concat_ranges(
            arrays.lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return WeightedSets(
            self.elements[positions], self.weights[positions], self.sizes[indices]
        )


def build_shingle_sets(texts: pa.StringArray, shingle_size: int) -> WeightedSets:
    """Hash each shingle of `shingle_size` lowercased words and weight it by its frequency.

    A text with fewer words, including an empty text, produces a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    padded_counts = np.maximum(words.counts, shingle_size)
    starts = arrays.lengths_to_offsets(padded_counts)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], words.counts)] = hash_strings(
        words.distinct
    )[words.codes]

    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        hashes *= arrays.GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    shingle_counts = padded_counts - shingle_size + 1
    hashes = hashes[arrays.concat_ranges(starts[:-1], shingle_counts)]

    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = arrays.run_start_mask(hashes)
    is_first[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_first)
    weights = np.diff(run_starts, append=len(hashes))
    return WeightedSets(
        hashes[run_starts], weights, arrays.row_sums(is_first, shingle_counts)
    )


def _min_dart_ranks(
    sets: WeightedSets, num_hashes: int, expected_hits: float
) -> np.ndarray:
    """Find each coordinate's minimum-rank hit, sampling `expected_hits` hits per set on average."""
    region_counts = 1 + np.ceil(np.log2(np.maximum(sets.weights, 1))).astype(np.int64)
    element_idx = arrays.lengths_to_row_indices(region_counts)
    level = arrays.concat_ranges(np.zeros(len(region_counts), np.int64), region_counts)
    lower_bound = (1 << level) >> 1
    width = np.maximum(lower_bound, 1).astype(np.float32)
    coverage = ((sets.weights[element_idx] - lower_bound) / width).astype(np.float32)
    set_idx = arrays.lengths_to_row_indices(sets.sizes)[element_idx]
    max_rank = (expected_hits / sets.totals()).astype(np.float32)[set_idx]
    state = arrays.mix64(sets.elements[element_idx] + level.view(np.uint64))

    min_ranks = np.full(len(sets.sizes) * num_hashes, _NO_DART)
    region = np.arange(len(state))
    rank = np.zeros(len(state), np.float32)
    while len(region):
        state += arrays.GOLDEN_GAMMA
        dart = arrays.mix64(state)
        uniform = ((dart >> 32).astype(np.uint32) + 0.5) * 2.0**-32
        rank -= np.log(uniform).astype(np.float32) / width[region]
        active = np.flatnonzero(rank <= max_rank[region])
        region = region[active]
        rank = rank[active]
        state = state[active]
        dart = dart[active]

        dart_id = dart.astype(np.uint32)
        is_hit = (dart_id & 0xFFFF) < coverage[region] * 2**16
        slot = set_idx[region] * num_hashes + ((dart_id >> 16) * num_hashes >> 16)
        # Positive floats sort like their bit patterns, so the minimum has the lowest rank.
        packed = rank.view(np.uint32).astype(np.uint64) << 32 | dart_id
        np.minimum.at(min_ranks, slot, np.where(is_hit, packed, _NO_DART))
    return min_ranks.reshape(-1, num_hashes)


def minhash_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute DartMinHash signatures for non-empty sets. Weights may be fractional."""
    signatures = np.empty((len(sets.sizes), num_hashes), np.uint64)
    pending = np.arange(len(sets.sizes))
    expected_hits = num_hashes * (math.log(num_hashes) + 2.5)
    while len(pending):
        signatures[pending] = _min_dart_ranks(sets, num_hashes, expected_hits)
        incomplete = np.flatnonzero((signatures[pending] == _NO_DART).any(axis=1))
        pending = pending[incomplete]
        sets = sets.take(incomplete)
        expected_hits = 2 * expected_hits
    return signatures


def lsh_band_keys(sets: WeightedSets, bands: int, rows: int) -> np.ndarray:
    """Hash each LSH band of `rows` signature values to a signed 64-bit key."""
    hashes = arrays.mix64(minhash_signatures(sets, bands * rows))
    return hashes.reshape(-1, bands, rows).sum(axis=2).view(np.int64)


def pairwise_weighted_jaccard(sets: WeightedSets) -> np.ndarray:
    """Return the exact pairwise weighted Jaccard similarity of sets with integer weights."""
    num_sets, totals = len(sets.sizes), sets.totals()
    # Expand each unit of weight into its own element, so a dot product sums the minimum weights.
    unit_idx = arrays.concat_ranges(np.zeros(len(sets.weights), np.int64), sets.weights)
    expanded = np.repeat(sets.elements, sets.weights) + unit_idx.view(np.uint64)
    order = np.argsort(expanded)
    is_first = arrays.run_start_mask(expanded[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = arrays.lengths_to_row_indices(totals)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared])

    intersection = np.zeros((num_sets, num_sets))
    chunk_size = max(1, _MATRIX_CELLS // num_sets)
    offsets = np.searchsorted(
        columns, np.arange(1, columns.max(initial=0) + chunk_size + 1, chunk_size)
    )
    for start, end in zip(offsets[:-1], offsets[1:]):
        membership = np.zeros(
            (num_sets, columns[end - 1] - columns[start] + 1), np.float32
        )
        membership[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection += membership @ membership.T
    np.fill_diagonal(intersection, totals)
    return intersection / (totals[:, None] + totals - intersection)
