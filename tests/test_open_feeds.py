"""Check that two-feed jobs progress while one feed is idle. Users and card numbers are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import timestamp_at, collect_sorted_rows, wait_until
from tillflow.plans.ingest.csv_files import load_purchase_files, load_user_files
from tillflow.plans.orders.service import order_service_first_pair
from tillflow.plans.orders.shipping import orders_with_timeout
from tillflow.streaming import clocks
from tillflow.streaming.job import Job

SECONDS_PER_DAY = 86_400
USER = "1,Ada,Lo,a@x.test,,192.0.2.1,1 Elm Row"
PURCHASE = "1,1000000000000001,9 Bill Road,$2,{},2024-01-25T10:02:54Z"


@contextmanager
def running(job: Job, run):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run)
        try:
            yield
        finally:
            job.cancel()
    future.result()


def test_purchases_ship_or_expire_while_both_feeds_are_idle(spark, job, feed):
    feed("users", {"id": 1, "address": "1 Elm Row"})
    purchases = [
        (1, SECONDS_PER_DAY),
        (1, 3 * SECONDS_PER_DAY),
        (2, 3 * SECONDS_PER_DAY),
    ]
    data_dir = feed(
        "purchases",
        *({"uid": uid, "arrived_at": timestamp_at(time)} for uid, time in purchases),
    )
    live_job = replace(job, follow=True)
    timeout = timedelta(seconds=4)
    orders, expired = (
        job.table(name, "purchase_seq bigint") for name in ("orders", "expired")
    )
    with running(
        live_job, lambda: orders_with_timeout(spark, data_dir, live_job, timeout)
    ):
        wait_until(lambda: not expired.read().isEmpty())
    assert (
        collect_sorted_rows(orders.read()),
        collect_sorted_rows(expired.read()),
    ) == ([(1,), (2,)], [(3,)])


def test_scheduled_run_ships_while_user_feed_is_idle(spark, job, feed):
    feed("users", {"id": 1, "address": "1 Elm Row"})
    for day in (1, 2):
        data_dir = feed(
            "purchases", {"uid": 1, "arrived_at": timestamp_at(day * SECONDS_PER_DAY)}
        )
        orders_df = orders_with_timeout(
            spark, data_dir, replace(job, input_complete=False)
        )
    assert collect_sorted_rows(orders_df.select("purchase_seq", "address")) == [
        (1, "1 Elm Row"),
        (2, "1 Elm Row"),
    ]


def test_slow_batch_does_not_mark_feeds_idle(spark, job, feed, monkeypatch):
    monkeypatch.setattr(clocks, "QUIET_TIME", timedelta(milliseconds=1))
    feed("users", {"id": 1, "address": "1 Elm Row"})
    data_dir = feed(
        "purchases", {"uid": 1, "arrived_at": timestamp_at(SECONDS_PER_DAY)}
    )
    assert orders_with_timeout(
        spark, data_dir, replace(job, input_complete=False)
    ).isEmpty()


def test_rows_arriving_after_max_feed_lag_still_join(spark, job, feed):
    short_lag_job = replace(
        job, input_complete=False, max_feed_lag=timedelta(milliseconds=1)
    )
    for topic, text, time in [
        ("purchases", PURCHASE.format("a"), 100),
        ("users", USER, 50),
    ]:
        message = {
            "topic": topic,
            "payload": text.encode(),
            "arrived_at": timestamp_at(time),
        }
        orders_df = order_service_first_pair(
            spark, feed("topic_messages", message), short_lag_job
        )
    assert collect_sorted_rows(orders_df) == [("users", 1, 1, "1 Elm Row", "a")]


def test_buffered_rows_are_written_and_emitted_exactly_once(spark, job, feed):
    long_lag_job = replace(job, input_complete=False, max_feed_lag=timedelta(days=999))
    feed("users", {"id": 1, "address": "1 Elm Row"})
    for day in (1, 2, 3):
        data_dir = feed(
            "purchases",
            *[{"uid": 1, "arrived_at": timestamp_at(day * SECONDS_PER_DAY)}] * 2,
        )
        assert orders_with_timeout(spark, data_dir, long_lag_job).isEmpty()
    buffer_paths = sorted(Path(job.folder, "state", "held").glob("0*"))
    assert [pq.read_table(path).num_rows for path in buffer_paths] == [3, 2, 2]
    feed("users", {"id": 2, "arrived_at": timestamp_at(1.5 * SECONDS_PER_DAY)})
    assert orders_with_timeout(spark, data_dir, long_lag_job).count() == 2
    shipped_df = orders_with_timeout(spark, data_dir, job).select("purchase_seq")
    assert collect_sorted_rows(shipped_df) == [(seq,) for seq in range(1, 7)]
