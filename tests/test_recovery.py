"""Tests for exactly-once streaming output after failures, cancellation and cache eviction."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    assert_results_equal,
    append_rows,
    read_output_lines,
    collect_sorted_rows,
    run_sql,
    force_skew_handling,
    wait_until,
    write_lines,
)
from tillflow import storage
from tillflow.plans.catalog import load_sql
from tillflow.plans.orders.service import (
    open_averages_table,
    order_service,
    order_service_averages,
)
from tillflow.plans.spend.live import every_fifth_spend
from tillflow.plans.text.counts import (
    approx_frequent_lines,
    count_text_feed,
    final_count,
)
from tillflow.plans.text.files import copy_feed
from tillflow.plans.text.windows import ingestion_time
from tillflow.plans.timing.windows import tumbling_product_count
from tillflow.records import ORDER
from tillflow.sources.text import stream_lines
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.job import STREAM_DEFAULTS, Batch, Job


@pytest.fixture
def crash_after(monkeypatch):
    """Fail the batch right after the next successful write to each named directory."""
    pending_dirs: set[str] = set()
    original_write_once = storage.write_once

    def write_then_crash(spark, path, write):
        original_write_once(spark, path, write)
        if Path(path).parent.name in pending_dirs:
            pending_dirs.remove(Path(path).parent.name)
            raise RuntimeError("the machine is gone")

    monkeypatch.setattr(storage, "write_once", write_then_crash)
    yield lambda *dir_names: pending_dirs.update(dir_names)
    assert not pending_dirs


def test_totals_are_written_exactly_once_despite_crashes(job, tmp_path, crash_after):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_lines(input_dir / "1.txt", ["a"] * 7 + ["b"] * 4)
    count_text_feed(job, str(input_dir), str(output_dir), every=5)
    write_lines(input_dir / "2.txt", ["a"] * 5)
    crash_after("line_totals", "out")
    count_text_feed(job, str(input_dir), str(output_dir), every=5)
    write_lines(input_dir / "3.txt", ["a", "a", "b"])
    count_text_feed(job, str(input_dir), str(output_dir), every=5)
    assert read_output_lines(output_dir) == ["a10", "a5", "b5"]


@pytest.mark.parametrize(
    ("query", "output"),
    [(final_count, "counts"), (approx_frequent_lines, "frequent_lines")],
)
def test_spark_state_store_is_consistent_after_replayed_write(
    spark, job, tmp_path, crash_after, query, output
):
    for batch_index in range(3):
        append_rows(tmp_path, "name_lines", ({"line": line} for line in "aab"))
        if batch_index < 2:
            crash_after(output)
        counts_df = query(spark, str(tmp_path), replace(job, restarts=1))
    assert collect_sorted_rows(counts_df) == [("a", 6), ("b", 3)]


def test_job_fails_after_three_restarts(spark, job, tmp_path):
    attempts = []

    def failing_step(batch: Batch) -> None:
        attempts.append(batch.id)
        raise RuntimeError("always")

    with pytest.raises(StreamingQueryException):
        job.run(
            stream_lines(spark, write_lines(tmp_path / "in.txt", ["a"])), failing_step
        )
    assert attempts == attempts[:1] * 4
    assert all(spark.conf.get(name, None) is None for name in STREAM_DEFAULTS)


def test_batch_is_replayed_when_state_write_fails(job, tmp_path, monkeypatch):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    original_write_once = storage.write_once
    failed_paths = []

    def fail_first_state_write(spark, path, write):
        if Path(path).parent.name == "line_totals" and not failed_paths:
            wait_until(lambda: list(output_dir.glob("batch=*")))
            failed_paths.append(path)
            raise RuntimeError("the machine is gone")
        original_write_once(spark, path, write)

    monkeypatch.setattr(storage, "write_once", fail_first_state_write)
    for name in ("1.txt", "2.txt"):
        write_lines(input_dir / name, ["a"] * 7)
        count_text_feed(job, str(input_dir), str(output_dir), every=5)
    assert failed_paths
    assert read_output_lines(output_dir) == ["a10", "a5"]


def test_follow_mode_reads_new_files_and_resumes_after_cancellation(
    spark, job, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    follow_job = replace(job, follow=True, interval=timedelta(milliseconds=100))
    write_lines(input_dir / "1.txt", ["a"])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            count_text_feed, follow_job, str(input_dir), str(output_dir)
        )
        try:
            wait_until(lambda: len(list(output_dir.glob("batch=*"))) == 1)
            Path(write_lines(tmp_path / "2.txt", ["a"])).rename(input_dir / "2.txt")
            wait_until(lambda: len(list(output_dir.glob("batch=*"))) == 2)
        finally:
            follow_job.cancel()
    future.result()
    write_lines(input_dir / "3.txt", ["a"])
    count_text_feed(Job(spark, job.folder), str(input_dir), str(output_dir))
    assert read_output_lines(output_dir) == ["a1", "a2", "a3"]


def backdate(path: str | Path) -> None:
    last_year = time.time() - timedelta(days=365).total_seconds()
    os.utime(path, (last_year, last_year))


def test_reads_late_arriving_text_file_with_old_mtime(job, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_lines(input_dir / "1.txt", ["new"])
    copy_feed(job, str(input_dir), str(output_dir))
    backdate(write_lines(input_dir / "2.txt", ["restored"]))
    copy_feed(job, str(input_dir), str(output_dir))
    assert read_output_lines(output_dir) == ["new", "restored"]


def test_reads_late_arriving_parquet_file_with_old_mtime(spark, job, tmp_path):
    append_rows(tmp_path, "name_lines", [{"line": "new"}])
    ingestion_time(spark, str(tmp_path), job)
    append_rows(tmp_path, "name_lines", [{"line": "restored"}])
    backdate(max(tmp_path.glob("name_lines.parquet/*")))
    ingested_df = ingestion_time(spark, str(tmp_path), job)
    assert collect_sorted_rows(ingested_df.select("line")) == [("new",), ("restored",)]


def test_replayed_publish_does_not_reuse_topic_offsets(spark, tmp_path, crash_after):
    topic = FolderTopic(spark, str(tmp_path), "news")
    messages_df = spark.range(2, numPartitions=1).selectExpr("string(id) AS message")
    topic.write(messages_df, "a")
    crash_after("news")
    with pytest.raises(RuntimeError):
        topic.write(messages_df, "b")
    for write_id in ("b", "c"):
        topic.write(messages_df, write_id)
    assert collect_sorted_rows(topic.read().select("seq")) == [
        (offset,) for offset in range(6)
    ]


def test_last_window_is_emitted_once_when_final_flush_crashes(
    spark, job, awkward_dir, crash_after
):
    partial_df = tumbling_product_count(
        spark, awkward_dir, replace(job, input_complete=False)
    )
    expected = run_sql(load_sql(tumbling_product_count), awkward_dir)
    assert partial_df.count() < expected.num_rows
    crash_after("open_window", "counts")
    tumbling_product_count(spark, awkward_dir, job)
    assert_results_equal(tumbling_product_count(spark, awkward_dir, job), expected)


def test_order_service_outputs_are_consistent_after_crashes(
    spark, job, tmp_path, crash_after
):
    tables = awkward.generate_tables()
    messages = sorted(
        tables["topic_messages"], key=lambda row: (row["arrived_at"], row["seq"])
    )
    append_rows(tmp_path, "averages", tables["averages"])
    append_rows(tmp_path, "topic_messages", messages[:250])
    order_service(spark, str(tmp_path), job)
    append_rows(tmp_path, "topic_messages", messages[250:])
    crash_after("purchases", "recent_purchases", ORDER.topic, "averages")
    orders_df = order_service(spark, str(tmp_path), job)

    assert_results_equal(orders_df, run_sql(load_sql(order_service), tmp_path))
    topic = FolderTopic(spark, job.output_path("topics"), ORDER.topic)
    assert topic.read().count() == orders_df.count()
    assert len(read_output_lines(Path(job.output_path("audit")))) == orders_df.count()
    assert_results_equal(
        open_averages_table(job).read(),
        run_sql(load_sql(order_service_averages), tmp_path),
    )


@pytest.mark.parametrize("query", [every_fifth_spend, tumbling_product_count])
def test_results_do_not_depend_on_caching(spark, awkward_dir, monkeypatch, query):
    monkeypatch.setattr(Batch, "cache", lambda batch, df: df)
    with force_skew_handling(spark):
        assert_results_equal(
            query(spark, awkward_dir), run_sql(load_sql(query), awkward_dir)
        )
