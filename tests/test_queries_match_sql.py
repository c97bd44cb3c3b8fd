"""Tests that each query with a reference SQL definition returns the same rows as that SQL."""

import inspect
from dataclasses import replace

import pytest

from tests import awkward
from tests.support import (
    assert_results_equal,
    append_rows,
    run_sql,
    sample_dir,
    force_skew_handling,
)
from tillflow.plans.catalog import discover_queries, load_sql, sql_path

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if sql_path(query).exists()
}

# The watermark advances between micro-batches, so the dropped rows depend on batch boundaries.
BATCH_DEPENDENT_QUERIES = {"live_window_average"}
STREAMING_QUERIES = sorted(
    {
        name
        for name, query in QUERIES.items()
        if "job" in inspect.signature(query).parameters
    }
    - BATCH_DEPENDENT_QUERIES
)

# Cumulative fraction of each feed written after each batch: users lead the other feeds, then lag.
BATCH_SPLIT_FRACTIONS = {"users": (0, 0.55, 0.6, 1), "other": (0, 0.4, 0.85, 1)}


def get_batch_rows(table: str, rows: list[dict], batch_index: int) -> list[dict]:
    rows_by_feed: dict[str, list[dict]] = {}
    for row in rows:
        rows_by_feed.setdefault(row.get("topic", table), []).append(row)
    batch_rows = []
    for name, feed_rows in rows_by_feed.items():
        start, end = BATCH_SPLIT_FRACTIONS.get(name, BATCH_SPLIT_FRACTIONS["other"])[
            batch_index : batch_index + 2
        ]
        batch_rows += feed_rows[int(start * len(feed_rows)) : int(end * len(feed_rows))]
    return batch_rows[::-1]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(spark, name):
    query = QUERIES[name]
    data_dir = sample_dir("sf0.001")
    assert_results_equal(query(spark, data_dir), run_sql(load_sql(query), data_dir))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STREAMING_QUERIES))
def test_matches_sql_on_edge_cases_with_hot_keys(spark, awkward_dir, name):
    query = QUERIES[name]
    with force_skew_handling(spark):
        assert_results_equal(
            query(spark, awkward_dir), run_sql(load_sql(query), awkward_dir)
        )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_matches_sql_on_edge_cases_with_restart_after_each_batch(
    spark, job, tmp_path, name
):
    query = QUERIES[name]
    tables = awkward.generate_tables()
    static_tables = (
        ["averages", "users"] if name == "orders_from_user_table" else ["averages"]
    )
    for table in static_tables:
        append_rows(tmp_path, table, tables.pop(table))
    with force_skew_handling(spark):
        for batch_index in range(3):
            for table, rows in tables.items():
                append_rows(tmp_path, table, get_batch_rows(table, rows, batch_index))
            result_df = query(
                spark, str(tmp_path), replace(job, input_complete=batch_index == 2)
            )
    assert_results_equal(result_df, run_sql(load_sql(query), tmp_path))
