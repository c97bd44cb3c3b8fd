"""Test the NumPy helpers against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.llm import arrays
from tillflow.llm.batches import hash_strings, limit_batch_size, split_words


@settings(deadline=None)
@given(st.sets(st.integers(0, 30)))
def test_every_other_in_runs_selects_from_the_left(positions):
    expected: list[int] = []
    for position in sorted(positions):
        if position - 1 not in expected:
            expected.append(position)
    assert (
        arrays.every_other_in_runs(np.array(sorted(positions), np.int64)).tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-9, 9), max_size=3), max_size=6))
def test_row_sums_handles_empty_rows(rows):
    values = np.array(sum(rows, []), np.int64)
    lengths = np.array(list(map(len, rows)), np.int64)
    assert arrays.row_sums(values, lengths).tolist() == list(map(sum, rows))


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aé \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=8), max_size=5
    )
)
def test_words_are_split_only_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.distinct.take(words.codes).to_pylist() == sum(expected, [])


def test_string_hash_is_order_sensitive_and_independent_of_adjacent_rows():
    first, second, third, fourth = hash_strings(pa.array(["ab", "ba", "ab\x00", "ab"]))
    assert first == fourth and len({first, second, third}) == 3


def test_limit_batch_size_splits_batches_and_preserves_rows():
    texts = ["x" * size for size in (10, 10, 500, 10, 10, 10, 10)]
    batches = list(limit_batch_size([pa.record_batch({"text": texts})], 60))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(batch.nbytes <= 60 or batch.num_rows == 1 for batch in batches)
