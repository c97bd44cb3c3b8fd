"""End-to-end pipeline tests on a synthetic corpus with one injected case of each defect type."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_sorted_rows, setting
from tillflow import storage
from tillflow.llm import queries
from tillflow.llm.__main__ import main
from tillflow.llm.tables import SCHEMAS, read_table
from tillflow.llm.token_shards import read_token_shards
from tillflow.llm.tokenizer_files import resolve_tokenizer_path


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(900, 25)
    clean_rows = [
        (n, generate_text(n, 150), "en", "web" if n < 50 else None) for n in range(60)
    ]
    bad_rows_by_stage = {
        "quality_rules": [
            (100, None),
            (101, ""),
            (102, "### ".join(generate_text(102, 90).split())),
        ],
        "near_duplicates": [
            (103, generate_text(3, 150)),
            (104, replace_random_words(generate_text(4, 150), 0, 2)),
            clean_rows[5],
        ],
        "decontamination": [(105, f"{generate_text(105, 30_000)} {benchmark_text}")],
    }
    documents = [
        *clean_rows,
        *(row for rows in bad_rows_by_stage.values() for row in rows),
    ]
    data_dir = write_tables(
        tmp_path, documents=documents, benchmark=[(1, benchmark_text)]
    )
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "row kept epoch key node id"
    )
    *filters, (_, mix), (_, encode) = corpus_pipeline.STAGES

    columns = docs.columns
    remaining_ids = Counter(row[0] for row in documents)
    for name, stage in filters:
        docs = storage.materialize(stage(spark, docs, data_dir), name)
        remaining_ids -= Counter(row[0] for row in bad_rows_by_stage[name])
        assert (
            Counter(row.doc_id for row in docs.collect()) == remaining_ids
            and docs.columns == columns
        )

    docs = storage.materialize(mix(spark, docs, data_dir), "mixed")
    source_counts = Counter(row.source for row in docs.collect())
    assert docs.columns == columns and source_counts == {"web": 38, None: 22}
    assert {row[name] for row in docs.collect() for name in columns[5:]} == {"clash"}

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.SHARD_TOKENIZER))
    checksums = [
        (
            doc_id,
            zlib.crc32(np.array([*tokenizer.encode(text).ids, queries.END_ID], "<u4")),
        )
        for doc_id, text in collect_sorted_rows(docs.select("doc_id", "text"))
    ]
    with setting(spark, queries.SHARDS_PATH_SETTING, str(tmp_path / "store")):
        assert (
            collect_sorted_rows(
                encode(spark, docs, data_dir).select("doc_id", "ids_crc32")
            )
            == checksums
        )
    assert read_token_shards(spark, str(tmp_path / "store")).count() == 60
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir).select("doc_id", "ids_crc32")
        )
        == checksums
    )


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert (
        query(spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))).collect()
        == []
    )


@pytest.fixture(scope="module")
def broken_dir(spark, tmp_path_factory) -> str:
    """Return a directory of tables whose text columns deliberately contain invalid UTF-8."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("broken"), labels=[(0, 1), (1, 0)], benchmark=[]
    )
    corrupt_df = spark.range(3).selectExpr(
        "id", f"'{generate_text(1, 30)}' || string(unhex('20C3FF41')) AS text"
    )
    corrupt_df.selectExpr("id AS doc_id", "text", "'a' AS source").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    corrupt_df.selectExpr("id AS page_id", "text AS url", "text AS html").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return data_dir


@pytest.mark.parametrize("query", queries.QUERIES)
def test_preserves_rows_with_invalid_utf8(spark, broken_dir, query):
    assert query(spark, broken_dir).toArrow().num_rows == 3


def test_cli_writes_query_result(spark, odd_dir, tmp_path):
    main(["license_report", "--data", odd_dir, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        queries.license_report(spark, odd_dir)
    )
