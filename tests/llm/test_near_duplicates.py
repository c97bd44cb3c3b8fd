"""Tests that DartMinHash estimates weighted Jaccard and clusters match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillflow.llm import darts
from tillflow.llm.near_duplicates import (
    NearDuplicateSearch,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillflow.llm.queries import near_duplicate_classes


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def reference_clusters(docs: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if (
            right not in clusters[left]
            and weighted_jaccard(shingle_sets[left], shingle_sets[right]) >= 0.8
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


@pytest.mark.parametrize("scale", [0.01, 1, 300])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(0)
    weights = rng.exponential(scale, (2, 200))
    elements = np.tile(rng.integers(0, 2**63, 200).astype(np.uint64), 2)
    left, right = darts.minhash_signatures(
        darts.WeightedSets(elements, weights.ravel(), np.full(2, 200)), 4096
    )
    exact_similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(exact_similarity, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30 * seed) for seed in range(1, 30)),
    ]
    batch_signatures = darts.minhash_signatures(
        darts.build_shingle_sets(pa.array(texts), 5), 125
    )
    for text, signature in zip(texts, batch_signatures):
        single_signature = darts.minhash_signatures(
            darts.build_shingle_sets(pa.array([text], pa.string()), 5), 125
        )
        assert (single_signature == signature).all() and len(set(signature)) == 125


def test_pairwise_similarities_are_exact(monkeypatch):
    monkeypatch.setattr(darts, "_MATRIX_CELLS", 64)
    rng = random.Random(0)
    texts = [
        None,
        "a b",
        "A\nb",
        *(" ".join(rng.choices("ab", k=size)) for size in range(0, 90, 9)),
    ]
    expected = [
        [weighted_jaccard(shingles(left), shingles(right)) for right in texts]
        for left in texts
    ]
    assert (
        darts.pairwise_weighted_jaccard(
            darts.build_shingle_sets(pa.array(texts), 5)
        ).tolist()
        == expected
    )


def test_query_matches_brute_force_clusters(spark, corpus_dir):
    expected = reference_clusters(
        read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(near_duplicate_classes(spark, corpus_dir)) == expected


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(400)]
    overlapping_texts = [
        " ".join(words[start : start + 94]) for start in (0, 10, 20, 30, 41)
    ]
    assert (
        weighted_jaccard(shingles(overlapping_texts[0]), shingles(overlapping_texts[1]))
        == 0.8
    )
    clusters_df = find_near_duplicates(
        make_df(spark, zip([5, 9, -2, 7, 1], overlapping_texts))
    )
    expected = {5: -2, 9: -2, -2: -2, 7: -2, 1: 1}
    assert (
        dict(collect_sorted_rows(clusters_df.select("doc_id", "class_id"))) == expected
    )


def test_finds_all_duplicates_in_buckets_spanning_multiple_blocks(spark):
    base_text = generate_text(1, 200)
    shared_prefix = generate_text(2, 150)
    variants = [replace_random_words(base_text, seed, 7) for seed in range(100, 112)]
    texts = [
        *(replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(40)),
        *variants,
        *(
            replace_random_words(variant, 200 + i, 3)
            for i, variant in enumerate(variants)
        ),
        *(f"{shared_prefix} {generate_text(seed, 40)}" for seed in range(300, 330)),
        *[base_text] * 30,
    ]
    random.Random(0).shuffle(texts)
    docs = list(enumerate(texts))
    # With one row per band, nearly all matching pairs occur only in buckets larger than a block.
    skewed_search = NearDuplicateSearch(bands=6, rows_per_band=1, block_docs=4)
    clusters_df = find_near_duplicates(make_df(spark, docs), skewed_search).drop("text")
    assert collect_sorted_rows(clusters_df) == reference_clusters(docs)


def test_second_pass_alone_finds_all_duplicates(spark, monkeypatch):
    def return_no_edges(self, members, texts, oversized_buckets):
        return make_df(spark, [], "high bigint, low bigint")

    monkeypatch.setattr(NearDuplicateSearch, "_first_links", return_no_edges)
    base_text = generate_text(1, 200)
    texts = [
        base_text,
        base_text,
        *(replace_random_words(base_text, seed, seed % 7) for seed in range(20)),
        base_text[:-200],
    ]
    docs = list(enumerate(texts[::-1]))
    clusters_df = find_near_duplicates(
        make_df(spark, docs), NearDuplicateSearch(block_docs=1)
    ).drop("text")
    assert collect_sorted_rows(clusters_df) == reference_clusters(docs)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    rows = [(None, text), (4, text), (4, text), (6, text), (6, text)]
    rows += [(8, other_text), (8, "b"), (9, "B"), (10, None), (11, " ")]
    docs = with_conflicting_columns(
        make_df(spark, rows), "node component kept row count"
    )
    clusters_df = (
        find_near_duplicates(docs)
        .select("doc_id", "class_id", "kept", "node")
        .distinct()
    )
    expected = [(None, None), (4, 4), (6, 4), (8, 8), (9, 8), (10, 10), (11, 10)]
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, min_id, doc_id == min_id, "clash") for doc_id, min_id in expected
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_deduplicated = [
        (None, text),
        (4, text),
        (8, min("b", other_text)),
        (10, None),
    ]
    assert (
        collect_sorted_rows(deduplicated_df.select("doc_id", "text"))
        == expected_deduplicated
    )
