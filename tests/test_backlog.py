"""Tests that backlogs are split into batches and cancelled runs don't reprocess committed ones."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    assert_results_equal,
    append_rows,
    read_output_lines,
    run_sql,
    write_lines,
)
from tillflow.plans.catalog import discover_queries, load_sql
from tillflow.plans.orders.catch_up import order_backlog_catch_up
from tillflow.plans.text.counts import count_text_feed
from tillflow.sources.tables import stream_table
from tillflow.streaming.backlog import BY_SEQ
from tillflow.streaming.job import Batch, Job


@pytest.mark.parametrize("stop", ["cancel", "crash"])
def test_splits_file_into_ordered_batches_and_resumes_after_interruption(
    spark, job, tmp_path, stop
):
    append_rows(tmp_path, "name_lines", ({"seq": 7 * i % 10} for i in range(10)))
    stream_df = stream_table(spark, str(tmp_path), "name_lines")
    processed_batches = []
    initial_job = replace(job, batch_rows=3)

    def process_batch(batch: Batch) -> None:
        processed_batches.append(
            (sorted(row.seq for row in batch.rows.collect()), batch.is_last)
        )
        if len(processed_batches) == 2 and stop == "crash":
            raise RuntimeError("the machine is gone")
        if len(processed_batches) == 2:
            initial_job.cancel()

    initial_job.run_to_end(stream_df, process_batch, rate_limited=False, order=BY_SEQ)
    if stop == "cancel":
        assert len(processed_batches) == 2
        Job(spark, job.folder, input_complete=False).run_to_end(
            stream_df, process_batch, order=BY_SEQ
        )
    else:
        assert processed_batches.pop(1) == ([3, 4, 5], False)
    assert processed_batches == [
        ([0, 1, 2], False),
        ([3, 4, 5], False),
        ([6, 7, 8], False),
        ([9], True),
    ]


def test_batches_text_file_backlog_by_size(job, tmp_path):
    for name in ("1.txt", "2.txt", "3.txt"):
        write_lines(tmp_path / "in" / name, ["a"] * 4)
    count_text_feed(
        replace(job, batch_bytes=10), f"{tmp_path}/in", f"{tmp_path}/out", every=5
    )
    assert read_output_lines(tmp_path / "out") == ["a10", "a5"]
    assert len(list(Path(job.folder, "progress", "commits").glob("[0-9]*"))) == 3


@pytest.mark.parametrize(
    "name",
    [
        "count_window_with_timeout",
        "drop_resent_purchases",
        "every_fifth_spend",
        "order_service_first_pair",
        "orders_with_timeout",
        "purchases_after_user_record",
        "running_count_with_expiry",
        "tumbling_product_count",
        "windowed_count",
    ],
)
def test_splitting_backlog_does_not_change_results(spark, job, awkward_dir, name):
    query = discover_queries()[name]
    result_df = query(spark, awkward_dir, replace(job, batch_rows=150))
    assert_results_equal(result_df, run_sql(load_sql(query), awkward_dir))
    assert list(Path(job.folder, "output").glob("*/*-000002"))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("current_users", "users"),
        ("dead_letters", "topic_messages"),
        ("purchase_sessions", "purchases"),
        ("top_lines_per_window", "name_lines"),
    ],
)
def test_unordered_jobs_process_interleaved_files_one_per_batch(
    spark, job, tmp_path, name, table
):
    query = discover_queries()[name]
    rows = awkward.generate_tables()[table]
    for start in (1, 0):
        append_rows(tmp_path, table, rows[start::2])
    result_df = query(spark, str(tmp_path), replace(job, batch_bytes=1))
    assert_results_equal(result_df, run_sql(load_sql(query), tmp_path))
    assert Path(job.folder, "progress", "commits", "1").exists()


def test_order_service_catches_up_without_reprocessing_batches(
    spark, job, awkward_dir, caplog
):
    with caplog.at_level("INFO", "tillflow.streaming.timing"):
        progress_df = order_backlog_catch_up(
            spark, awkward_dir, job.folder, pause_after=4
        )
    assert_results_equal(
        progress_df, run_sql(load_sql(order_backlog_catch_up), awkward_dir)
    )
    assert caplog.text.count(" decode: ") == 5
    order_count = max(row.orders for row in progress_df.collect())
    assert len(read_output_lines(Path(job.output_path("audit")))) == order_count
