"""Tests for streaming job semantics and state, using inputs small enough to verify by hand."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    read_output_lines,
    collect_sorted_rows,
    write_lines,
)
from tillflow.plans.accounts.records import current_users
from tillflow.plans.orders.service import order_service_averages, stage_processing_times
from tillflow.plans.orders.shipping import (
    orders_with_timeout,
    purchases_after_user_record,
)
from tillflow.plans.spend.live import (
    backfill_then_stream_averages,
    count_window_with_timeout,
)
from tillflow.plans.text.counts import (
    IDLE_TIMEOUT,
    every_fifth_from_history,
    running_count_with_expiry,
)
from tillflow.plans.text.windows import (
    count_per_window,
    ingestion_time,
    windowed_count,
    windowed_count_wall_clock,
)
from tillflow.plans.timing.windows import (
    live_window_average,
    purchase_sessions,
    tumbling_product_count,
    window_contents,
)
from tillflow.sinks.rejects import RejectedRowError
from tillflow.sources.text import stream_lines
from tillflow.streaming.counts import ExpiringLineCounter, LineHistory
from tillflow.streaming.job import JobChangedError
from tillflow.streaming.pairing import IntervalJoin

SECONDS_PER_HOUR = 3_600


def make_purchases_at(*seconds: float) -> list[dict]:
    return [
        {"uid": 1, "price": "$1", "event_time": timestamp_at(second)}
        for second in seconds
    ]


def test_window_is_emitted_only_after_it_closes(spark, job, feed):
    def run_and_collect_seqs(data_dir: str, input_complete: bool) -> list[int]:
        contents_df = window_contents(
            spark, data_dir, replace(job, input_complete=input_complete)
        )
        return [seq for (seq,) in collect_sorted_rows(contents_df.select("seq"))]

    assert (
        run_and_collect_seqs(feed("purchases", *make_purchases_at(0, 1)), False) == []
    )
    assert run_and_collect_seqs(feed("purchases", *make_purchases_at(5)), False) == [
        0,
        1,
    ]
    assert run_and_collect_seqs(
        feed("purchases", *make_purchases_at(1, 4, 60)), False
    ) == [0, 1, 2, 4]
    assert run_and_collect_seqs(feed("purchases"), True) == [0, 1, 2, 4, 5]


def test_resumed_job_does_not_reopen_closed_windows(spark, job, feed):
    for seconds in ([1, 100], [2, 101, 120]):
        data_dir = feed(
            "purchases",
            *({**row, "product": "a"} for row in make_purchases_at(*seconds)),
        )
        counts_df = tumbling_product_count(spark, data_dir, job)
    assert collect_sorted_rows(counts_df) == [
        (timestamp_at(0), "a", 1),
        (timestamp_at(100), "a", 1),
        (timestamp_at(120), "a", 1),
    ]


def test_out_of_order_line_is_counted_in_its_original_window(spark, job, feed):
    for seconds, input_complete in [([1, 21], False), ([19, 41], False), ([18], True)]:
        data_dir = feed(
            "name_lines",
            *({"line": "a", "arrived_at": timestamp_at(time)} for time in seconds),
        )
        counts_df = windowed_count(
            spark, data_dir, replace(job, input_complete=input_complete)
        )
    assert collect_sorted_rows(counts_df.select("window_start", "total")) == [
        (timestamp_at(0), 3),
        (timestamp_at(20), 1),
        (timestamp_at(40), 1),
    ]
    assert read_output_lines(Path(job.output_path("text"))) == ["a1", "a1", "a2"]
    assert read_output_lines(Path(job.output_path("corrections"))) == ["a3"]


def test_live_average_drops_only_rows_behind_watermark(spark, job, feed):
    def run_and_collect(seconds: list[float], input_complete: bool) -> list[tuple]:
        data_dir = feed("purchases", *make_purchases_at(*seconds))
        configured_job = replace(job, input_complete=input_complete)
        averages_df = live_window_average(
            spark, data_dir, configured_job, delay=timedelta(seconds=10)
        )
        return collect_sorted_rows(averages_df.select("window_start", "purchases"))

    next_year = 366 * 24 * SECONDS_PER_HOUR
    assert run_and_collect([0, 1, 20, next_year], False) == [(timestamp_at(0), 2)]
    assert run_and_collect([1, 15, 100], False) == [
        (timestamp_at(0), 2),
        (timestamp_at(14), 1),
        (timestamp_at(20), 1),
    ]
    assert run_and_collect([], True)[3:] == [
        (timestamp_at(100), 1),
        (timestamp_at(next_year), 1),
    ]
    assert run_and_collect([200, next_year], True)[3:] == [
        (timestamp_at(100), 1),
        (timestamp_at(200), 1),
        (timestamp_at(next_year), 2),
    ]
    assert collect_sorted_rows(job.table("late", "event_time timestamp").read()) == [
        (timestamp_at(1),)
    ]


def test_purchase_rewrites_only_affected_session(spark, job, feed):
    purchase_sessions(
        spark,
        feed(
            "purchases", *make_purchases_at(0, SECONDS_PER_HOUR, 2 * SECONDS_PER_HOUR)
        ),
        job,
    )
    assert (
        purchase_sessions(
            spark, feed("purchases", *make_purchases_at(SECONDS_PER_HOUR + 1)), job
        ).count()
        == 3
    )
    latest_write_dir = max(Path(job.output_path("sessions")).glob("0*"))
    assert collect_sorted_rows(
        spark.read.parquet(str(latest_write_dir)).select("purchases")
    ) == [(2,)]


def test_late_purchase_merges_two_sessions(spark, job, feed):
    assert (
        purchase_sessions(
            spark, feed("purchases", *make_purchases_at(0, SECONDS_PER_HOUR)), job
        ).count()
        == 2
    )
    sessions_df = purchase_sessions(
        spark, feed("purchases", *make_purchases_at(SECONDS_PER_HOUR / 2)), job
    )
    assert collect_sorted_rows(sessions_df) == [
        (1, timestamp_at(0), timestamp_at(SECONDS_PER_HOUR), 3, 3.0)
    ]


@pytest.mark.parametrize(
    ("history", "from_history"), [(0, (0, 0)), (13, (10, 3)), (25, (10, 10))]
)
def test_stream_completes_partial_count_windows_from_backfill(
    spark, feed, history, from_history
):
    purchases = (
        {"uid": 1, "price": f"${n}", "arrived_at": timestamp_at(n)}
        for n in range(1, 26)
    )
    averages_df = backfill_then_stream_averages(
        spark, feed("purchases", *purchases), go_live=timestamp_at(history + 1)
    )
    assert collect_sorted_rows(averages_df) == [
        (1, 0, 5.5, from_history[0]),
        (1, 1, 15.5, from_history[1]),
    ]


def test_idle_count_window_closes_once_when_other_keys_advance_time(spark, job, feed):
    week = 168 * SECONDS_PER_HOUR
    arrivals = [(1, 0), (1, 5), (2, week + 5), (None, week + 6), (None, week + 7)]
    closed_windows_per_run = []
    for uid, time in arrivals:
        data_dir = feed(
            "purchases", {"uid": uid, "price": "$3", "arrived_at": timestamp_at(time)}
        )
        closed_windows_per_run.append(
            collect_sorted_rows(count_window_with_timeout(spark, data_dir, job))
        )
    assert closed_windows_per_run == [[]] * 3 + [[(1, 0, 2, 3.0, "idle")]] * 2


def test_stale_user_record_does_not_overwrite_newer_record(spark, job, feed):
    current_users(spark, feed("users", {"seq": 9, "id": 1, "address": None}), job)
    users_df = current_users(
        spark, feed("users", {"seq": 3, "id": 1, "address": "old"}), job
    )
    assert collect_sorted_rows(users_df.select("id", "seq", "address")) == [
        (1, 9, None)
    ]


def test_full_line_history_is_retained_in_state(spark, job, feed):
    for occurrences in (3, 4):
        data_dir = feed("name_lines", *[{"line": "a"}] * occurrences)
        totals_df = every_fifth_from_history(spark, data_dir, job)
    assert collect_sorted_rows(totals_df) == [("a", 5, 5, "a5")]
    assert collect_sorted_rows(LineHistory(job).runs.read()) == [
        ("a", 0, 1, 3),
        ("a", 3, 1, 4),
    ]


def test_idle_lines_are_evicted_from_state(spark, job, feed):
    lines = (
        {"line": line, "arrived_at": timestamp_at(time)}
        for line, time in zip("abc", (0, 1, 601))
    )
    running_count_with_expiry(spark, feed("name_lines", *lines), job)
    assert collect_sorted_rows(
        ExpiringLineCounter(job, IDLE_TIMEOUT).live.read().select("line")
    ) == [("b",), ("c",)]


def test_interval_join_evicts_expired_rows_from_state(spark, job, feed):
    feed(
        "users",
        *(
            {"id": 1, "arrived_at": timestamp_at(hour * SECONDS_PER_HOUR)}
            for hour in (0, 30, 40)
        ),
    )
    data_dir = feed(
        "purchases",
        *(
            {"uid": 1, "arrived_at": timestamp_at(hour * SECONDS_PER_HOUR)}
            for hour in (1, 41, 50)
        ),
    )
    assert purchases_after_user_record(spark, data_dir, job).count() == 5
    buffered_df = IntervalJoin(job, timedelta(hours=24)).held.read()
    assert collect_sorted_rows(buffered_df.select("arrived_at")) == [
        (timestamp_at(hour * SECONDS_PER_HOUR),) for hour in (30, 40, 41, 50)
    ]


def test_idle_user_feed_delays_orders_by_at_most_max_feed_lag(spark, job, feed):
    feed("users", {"id": 1, "address": "1 Elm Row"})
    data_dir = feed(
        "purchases",
        *({"uid": 1, "arrived_at": timestamp_at(time)} for time in (10, 100)),
    )
    live_job = replace(job, input_complete=False, max_feed_lag=timedelta(seconds=60))
    orders_df = orders_with_timeout(spark, data_dir, live_job)
    assert collect_sorted_rows(orders_df.select("purchase_seq", "address")) == [
        (1, "1 Elm Row")
    ]


def test_invalid_price_raises_in_strict_mode_and_is_quarantined_otherwise(
    spark, job, feed
):
    payload = b"1,2,a,free,lamp,2024-01-25T10:02:54Z"
    feed("averages")
    data_dir = feed("topic_messages", {"topic": "purchases", "payload": payload})
    with pytest.raises(RejectedRowError, match="bad_price"):
        order_service_averages(spark, data_dir, replace(job, strict=True))
    assert order_service_averages(spark, data_dir, job).isEmpty()
    rejected_df = spark.read.parquet(job.output_path("bad_messages"))
    assert collect_sorted_rows(rejected_df.select("payload", "reason")) == [
        (payload, "bad_price")
    ]


def test_processing_times_are_recorded_for_every_stage(spark, job, awkward_dir):
    start = datetime.now(timezone.utc)
    timings = stage_processing_times(spark, awkward_dir, job).toArrow().to_pylist()
    record_counts = {row["stage"]: row["records"] for row in timings}
    order_count = spark.read.parquet(job.output_path("orders")).count()
    assert record_counts.keys() == {"decode", "pair", "publish", "audit", "average"}
    assert (
        record_counts["decode"],
        record_counts["pair"],
        record_counts["publish"],
    ) == (350, order_count, order_count)
    for row in timings:
        end = row["started_at"] + timedelta(milliseconds=row["millis"])
        assert start < row["started_at"] < end < datetime.now(timezone.utc)


def test_ingestion_timestamps_use_processing_time_and_are_stable_across_runs(
    spark, job, feed
):
    start = datetime.now(timezone.utc)
    first_run_rows = collect_sorted_rows(
        ingestion_time(spark, feed("name_lines", {"line": ""}, {"line": ""}), job)
    )
    all_rows = collect_sorted_rows(
        ingestion_time(spark, feed("name_lines", {"line": "b"}), job)
    )
    assert all_rows[:2] == first_run_rows
    assert [row[:2] for row in all_rows] == [(0, ""), (1, ""), (2, "b")]
    assert start <= all_rows[0][2] <= all_rows[2][2] <= datetime.now(timezone.utc)


def test_wall_clock_windows_ignore_recorded_arrival_time(spark, feed):
    start = datetime.now(timezone.utc)
    data_dir = feed("name_lines", *({"line": line} for line in ("a", "", "a")))
    counts = collect_sorted_rows(windowed_count_wall_clock(spark, data_dir))
    assert [row[2:] for row in counts] == [("", 1, "1"), ("a", 2, "a2")]
    for window_start, window_end, *_ in counts:
        assert window_end - window_start == timedelta(seconds=20)
        assert start < window_end and window_start <= datetime.now(timezone.utc)


def test_rate_limited_stream_processes_all_files_before_stopping(spark, job, tmp_path):
    for name in ("1.txt", "2.txt"):
        write_lines(tmp_path / "in" / name, ["a"])
    lines_df = stream_lines(spark, str(tmp_path / "in"), max_files=1)
    table = job.table("counts", "line string, total bigint")
    count_per_window(
        job, lines_df.withColumn("arrived_at", F.lit(timestamp_at(0))), table
    )
    assert collect_sorted_rows(table.read()) == [("a", 2)]


@pytest.mark.parametrize(
    ("query", "changed"),
    [
        (purchase_sessions, {"gap": timedelta(minutes=1)}),
        (count_window_with_timeout, {"idle": timedelta(minutes=1)}),
        (running_count_with_expiry, {"idle": timedelta(days=1)}),
        (purchases_after_user_record, {"horizon": timedelta(days=2)}),
        (backfill_then_stream_averages, {"go_live": timestamp_at(0)}),
    ],
)
def test_resuming_with_changed_time_parameter_raises(spark, job, feed, query, changed):
    for table in ("users", "purchases", "name_lines"):
        data_dir = feed(table)
    query(spark, data_dir, job)
    with pytest.raises(JobChangedError):
        query(spark, data_dir, job, **changed)
