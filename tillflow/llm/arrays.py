"""NumPy helpers for integer hashing and ragged arrays (flat values plus row lengths)."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with good avalanche behavior."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit integers to slots in a hash table of size `2 ** bits`."""
    hashed = keys.view(np.uint64) * GOLDEN_GAMMA
    hashed >>= 64 - bits
    return hashed.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for all rows."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row using a 64-bit accumulator. Empty rows sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def every_other_in_runs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first.

    These are the non-overlapping pairs a left-to-right scan merges in a run of identical symbols.
    """
    successors = np.flatnonzero(np.diff(positions) == 1) + 1
    if not len(successors):
        return positions
    run_offsets = np.arange(len(successors))
    run_offsets -= np.maximum.accumulate(
        run_offsets * run_start_mask(successors - run_offsets)
    )
    return np.delete(positions, successors[run_offsets % 2 == 0])
