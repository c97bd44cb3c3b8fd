"""Test that winnowing finds exactly the same windows as a brute-force comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_results_equal, collect_sorted_rows, force_skew_handling
from tillflow.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)
from tillflow.llm.queries import benchmark_overlap

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_TEXT = " ".join(f"w{i}" for i in range(20))


def part(start: int, end: int) -> str:
    return " ".join(BENCHMARK_TEXT.split()[start:end])


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir):
    assert_results_equal(
        benchmark_overlap(spark, corpus_dir), run_sql("benchmark_overlap", corpus_dir)
    )


def test_handles_hash_ties_and_skewed_fingerprints(spark, tmp_path):
    rng = random.Random(0)

    def generate_rows(sizes) -> list[tuple]:
        return [
            (n, " ".join(rng.choices("aaab", k=size))) for n, size in enumerate(sizes)
        ]

    tables = {
        "documents": generate_rows(range(0, 90, 3)),
        "benchmark": generate_rows([6, 7, 9, 10, 11, 25, 25]),
    }
    data_dir = write_tables(tmp_path, **tables)
    with force_skew_handling(spark):
        assert_results_equal(
            benchmark_overlap(spark, data_dir), run_sql("benchmark_overlap", data_dir)
        )


@pytest.mark.parametrize("gram", [1, 6, 10])
def test_hit_spans_cover_all_matching_words(spark, gram):
    texts = [
        f"x {part(3, 12)} x",
        f"x, {part(3, 13).upper()}!",
        f"{part(0, 15)} x {part(8, 20)}",
    ]
    docs = make_df(spark, enumerate(texts))
    benchmark_df = make_df(spark, [(7, BENCHMARK_TEXT)], BENCHMARK_SCHEMA)
    results = (
        find_contamination(docs, benchmark_df, Winnowing(gram=gram))
        .orderBy("doc_id")
        .collect()
    )
    spans = [list(map(tuple, row.hit_spans)) for row in results]
    assert spans == [[], [(1, 10)], [(0, 14), (16, 27)]]
    assert [(row.n_hit, row.item_ids) for row in results] == [
        (0, []),
        (10, [7]),
        (27, [7]),
    ]


def test_fingerprint_density_is_about_one_third(spark):
    docs = make_df(spark, [(1, generate_text(1, 6_000))]).select(
        F.split("text", " ").alias("words")
    )
    fingerprints = F.array_distinct(Winnowing().window_marks(F.col("words"), 10))
    assert 1_850 < docs.select(F.size(fingerprints)).first()[0] < 2_150


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, BENCHMARK_TEXT),
        (None, None),
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (1, "clean"),
        (2, "no id"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "key hit n_hit words window unwanted"
    )
    benchmark_df = with_conflicting_columns(
        make_df(
            spark,
            [(7, BENCHMARK_TEXT), (7, BENCHMARK_TEXT), (None, "No id.")],
            BENCHMARK_SCHEMA,
        ),
        "words width",
    )
    result_df = find_contamination(docs, benchmark_df).select(
        "doc_id", "n_hit", "item_ids", "key", "hit"
    )
    expected_hits = [
        (None, 0, []),
        (None, 20, [7]),
        (1, 0, []),
        (1, 20, [7]),
        (1, 20, [7]),
        (2, 2, []),
    ]
    assert collect_sorted_rows(result_df) == [
        (*hit, "clash", "clash") for hit in expected_hits
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        (None, None),
        (1, "clean"),
    ]


def test_empty_benchmark_yields_no_contamination(spark):
    result_df = find_contamination(
        make_df(spark, [(1, BENCHMARK_TEXT)]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(
        result_df.select("n_words", "n_hit", "contaminated")
    ) == [(20, 0, False)]
