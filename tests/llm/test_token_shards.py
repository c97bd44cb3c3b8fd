"""Tests that token IDs are preserved exactly through encoding, grammar compression and storage."""

import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, setting
from tillflow.llm import encoding, repair
from tillflow.llm.queries import (
    COUNT_TOKENIZER,
    END_ID,
    SHARD_TOKENIZER,
    stored_token_ids,
)
from tillflow.llm.token_shards import read_token_shards, write_token_shards
from tillflow.llm.tokenizer_files import resolve_tokenizer_path


@cache
def definition(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text("utf-8")


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(definition(name))


def reference_token_ids(text: str | None, name: str = SHARD_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def expected_token_bytes(text: str | None) -> bytes:
    return np.array([*reference_token_ids(text), END_ID], "<u4").tobytes()


def assert_matches_reference_encoding(
    encoder, texts: list, name: str = SHARD_TOKENIZER
) -> None:
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(text, name) for text in texts]
    assert [row.tolist() for row in np.split(ids, np.cumsum(counts))[:-1]] == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=4),
    st.randoms(use_true_random=True),
)
def test_grammar_decodes_arbitrary_ranges(phrases, rng):
    ids = [70_000 * n for phrase in rng.choices(phrases or [[]], k=60) for n in phrase]
    grammar = repair.compress(np.array(ids, np.uint32))
    start = rng.randint(0, len(ids) + 1)
    stop = rng.randint(0, len(ids) + 1)
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


def test_compresses_repeated_sequences_into_nested_rules():
    phrase = np.random.default_rng(0).integers(0, 500, 300)
    grammar = repair.compress(np.tile(phrase, 200))
    assert len(grammar.sequence) + grammar.rules.size < 1_000
    lengths = np.concatenate(
        [np.ones(len(grammar.alphabet)), grammar.expansion_lengths]
    )
    assert (lengths[grammar.rules].sum(axis=1) == grammar.expansion_lengths).all()
    assert len(np.unique(grammar.rules, axis=0)) == len(grammar.rules)


def test_replaces_more_frequent_of_two_overlapping_pairs():
    ids = [
        token
        for n in range(30)
        for token in ([1, 2, 3, 10 + n] if n < 8 else [2, 3, 10 + n])
    ]
    grammar = repair.compress(np.array(ids))
    assert grammar.alphabet[grammar.rules[0]].tolist() == [2, 3]


@pytest.mark.parametrize("alphabet", [2**15, 40_000])
def test_large_alphabets_round_trip_even_if_symbol_space_is_exhausted(alphabet):
    rng = np.random.default_rng(0)
    ids = np.tile(np.concatenate([rng.permutation(alphabet) for _ in range(3)]), 7)
    grammar = repair.compress(ids)
    assert grammar.sequence.itemsize == (2 if alphabet == 2**15 else 4)
    assert len(grammar.sequence) < len(ids) and (grammar.decode() == ids).all()


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("aA's.1é \n\t\x00\x85\xa0İ"), min_size=1, max_size=4)
)
def test_word_encoder_matches_reference_tokenizer(texts):
    assert_matches_reference_encoding(
        encoding.encoder_for(definition(SHARD_TOKENIZER)), texts
    )


def test_word_cache_handles_collisions_and_evictions(monkeypatch):
    monkeypatch.setattr(encoding, "_TABLE_BITS", 6)
    encoder = encoding.CachedWordEncoder(definition(SHARD_TOKENIZER))
    latin_text = " ".join(f"a{chr(code)}B{chr(code)}" for code in range(0x300))
    shared_prefix_text = " ".join(
        "internationalisation"[:size] for size in range(1, 21)
    )
    for seed in range(4):
        assert_matches_reference_encoding(
            encoder,
            [
                *EDGE_CASE_TEXTS,
                latin_text,
                generate_text(seed, 500),
                "1234567 12345678",
            ],
        )
        assert_matches_reference_encoding(
            encoder, [shared_prefix_text, "the the\x00 of"]
        )
        assert_matches_reference_encoding(
            encoder, [shared_prefix_text, "the the\x00 of"]
        )


def test_other_tokenizers_fall_back_to_text_encoder():
    encoder = encoding.encoder_for(definition(COUNT_TOKENIZER))
    assert type(encoder) is encoding.TextEncoder
    assert_matches_reference_encoding(encoder, EDGE_CASE_TEXTS, COUNT_TOKENIZER)


def test_query_returns_reference_token_ids_in_order(spark, corpus_dir):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ):
        token_bytes = expected_token_bytes(text)
        expected.append(
            (doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        offset += len(token_bytes) // 4
    assert collect_sorted_rows(stored_token_ids(spark, corpus_dir)) == expected


def test_multi_shard_store_with_edge_case_rows_supports_full_and_range_reads(
    spark, tmp_path
):
    rows = [(None, "first")] * 2 + [
        (n // 2, generate_text(n // 2, n // 2 % 40)) for n in range(300)
    ]
    docs = with_conflicting_columns(
        make_df(spark, random.Random(0).sample(rows, len(rows))), "id part start ids"
    )
    path = str(tmp_path / "store")
    tokenizer_path = resolve_tokenizer_path(SHARD_TOKENIZER)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_token_shards(docs, path, tokenizer_path, END_ID, shard_tokens=400)
    shards_df = spark.read.parquet(f"{path}/shards")
    assert shards_df.count() > shards_df.select("part").distinct().count() > 1

    offsets = np.cumsum(
        [0, *(len(expected_token_bytes(text)) // 4 for _, text in rows)]
    )
    expected = [
        (offset, doc_id, expected_token_bytes(text))
        for offset, (doc_id, text) in zip(offsets, rows)
    ]
    assert (
        collect_sorted_rows(
            read_token_shards(spark, path).select("start", "doc_id", "ids")
        )
        == expected
    )
    for min_id, max_id in [(0, 0), (37, 90), (500, 600)]:
        range_df = read_token_shards(spark, path, (min_id, max_id)).select(
            "start", "doc_id", "ids"
        )
        assert "GreaterThanOrEqual(last_doc_id" in get_physical_plan(range_df)
        assert (
            collect_sorted_rows(range_df) == expected[2 + 2 * min_id : 4 + 2 * max_id]
        )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_shards(docs, path, tokenizer_path, END_ID)
