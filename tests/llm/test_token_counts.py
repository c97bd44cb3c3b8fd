"""Tests that vectorized BPE token counts match the tokenizers library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_df, read_stored_rows, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillflow.llm.queries import COUNT_TOKENIZER, SHARD_TOKENIZER, document_token_counts
from tillflow.llm.token_counts import TokenCounter, count_tokens
from tillflow.llm.tokenizer_files import resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *"aelst'1.é \n\t\x1c\x85\xa0　",
    "the",
    "'ll",
    "  ",
    "<|endoftext|>",
    "😀",
    "漢",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(COUNT_TOKENIZER))


@pytest.fixture(scope="module")
def assert_counts(library):
    counter = TokenCounter(
        Path(resolve_tokenizer_path(COUNT_TOKENIZER)).read_text("utf-8")
    )

    def check_counts(texts: list[str]) -> None:
        expected = [
            len(library.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert counter.count(pa.array(texts, pa.string())).tolist() == expected

    return check_counts


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_counts_match_for_arbitrary_texts(assert_counts, texts):
    assert_counts(texts)


def test_counts_match_for_repeated_characters_and_long_words(assert_counts):
    char_runs = [char * size for char in "a=. \n0" for size in (2, 3, 5, 7, 33, 1_001)]
    assert_counts(
        [
            *char_runs,
            "ab" * 500,
            "".join(random.Random(0).choices("etaoinshr", k=20_000)),
        ]
    )


def test_counts_match_across_unicode_ranges(assert_counts):
    code_points = [*range(0x1000), *range(0xE000, 0x32000, 37)]
    assert_counts(
        [f"the{chr(code)}'s {chr(code)}1 {chr(code)} x" for code in code_points]
    )


def test_query_counts_tokens_for_every_document(spark, corpus_dir, library):
    expected = []
    for doc_id, text in sorted(
        read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ):
        count = len(library.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), count, count > 512))
    assert collect_sorted_rows(document_token_counts(spark, corpus_dir)) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(None, "the é"), (1, None), (1, None)]), "id n_tokens"
    )
    counts_df = count_tokens(docs, resolve_tokenizer_path(COUNT_TOKENIZER))
    assert collect_sorted_rows(counts_df) == [(None, 6, 2), (1, 0, 0), (1, 0, 0)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_df(spark, []), resolve_tokenizer_path(SHARD_TOKENIZER))
