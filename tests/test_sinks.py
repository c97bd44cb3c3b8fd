"""Tests for the sinks, including atomic and idempotent writes."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    read_output_lines,
    collect_sorted_rows,
    setting,
    write_lines,
)
from tillflow import storage
from tillflow.plans.ingest.csv_files import load_user_files
from tillflow.plans.ingest.topics import topic_rewrite
from tillflow.plans.timing.windows import window_contents
from tillflow.sinks.append import AppendTable, TextFolder
from tillflow.sinks.audit import AuditLog, Deployment
from tillflow.sinks.console import PREVIEW_ROWS_SETTING, ConsoleSink
from tillflow.sinks.keyed import (
    COMPACT_EVERY,
    KeyedTable,
    LogTable,
    list_superseded_folders,
)
from tillflow.sources.text import read_lines
from tillflow.sources.topics import FolderTopic

AVERAGES_SCHEMA = "uid bigint, average double"


@pytest.fixture
def averages(spark):
    def build_df(*rows: tuple[int, float]):
        values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
        return (
            spark.range(1, numPartitions=1)
            .select(F.inline(values))
            .toDF("uid", "average")
        )

    return build_df


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().isEmpty()
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.write(
            spark.range(8).filter(F.isnull(F.assert_true(F.col("id") < 7))), "a"
        )
    assert table.read().isEmpty()
    for write_id in ("a", "a", "b"):
        table.write(spark.range(2), write_id)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,), (1,)]


def test_text_round_trip_preserves_lines(spark, tmp_path):
    lines = ["\ufeffmark", "", " \t", '"a", b\\', "😀\u2028\x00", "\ufeffmark"]
    lines_df = spark.createDataFrame(
        [(line,) for line in lines], "line string"
    ).coalesce(1)
    TextFolder(str(tmp_path), "line").write(lines_df, "a")
    assert read_output_lines(tmp_path) == sorted(lines)
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == collect_sorted_rows(
        lines_df
    )


def test_keyed_table_upserts_and_ignores_replays(spark, tmp_path, averages):
    table = KeyedTable(spark, str(tmp_path), AVERAGES_SCHEMA, ["uid"])
    table.seed(averages((1, 1.0), (2, 2.0)))
    table.write(averages((2, 20.0), (3, 30.0)), "a")
    table.write(averages((3, 300.0)), "b")
    table.write(averages((2, 20.0), (3, 30.0)), "a")
    table.seed(averages((9, 9.0)))
    assert collect_sorted_rows(table.read()) == [(1, 1.0), (2, 20.0), (3, 300.0)]
    assert collect_sorted_rows(table.read(before="b")) == [
        (1, 1.0),
        (2, 20.0),
        (3, 30.0),
    ]
    assert collect_sorted_rows(table.lookup(spark.range(3, 5).toDF("uid"))) == [
        (3, 300.0)
    ]


def test_compaction_preserves_rows_and_deletes_only_current_run_dirs(
    spark, tmp_path, averages
):
    def open_tables():
        keyed_table = KeyedTable(
            spark, str(tmp_path / "keyed"), AVERAGES_SCHEMA, ["uid"]
        )
        return keyed_table, LogTable(spark, str(tmp_path / "log"), AVERAGES_SCHEMA)

    rows = [(i % 3, float(i)) for i in range(2 * COMPACT_EVERY + 2)]
    for table in open_tables():
        table.write(averages((9, 9.0)), "earlier-run")
    previous_run_paths = set(tmp_path.glob("*/*"))
    keyed_table, log_table = open_tables()
    for i, row in enumerate(rows):
        keyed_table.write(averages(row), str(i))
        log_table.write(averages(row), str(i))
    assert dict(collect_sorted_rows(keyed_table.read())) == dict([(9, 9.0), *rows])
    assert collect_sorted_rows(log_table.read()) == sorted([(9, 9.0), *rows])
    assert previous_run_paths < set(tmp_path.glob("*/*"))
    assert len(list(tmp_path.glob("log/*"))) < COMPACT_EVERY


def test_small_lookup_prunes_scan_with_predicate_pushdown(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), AVERAGES_SCHEMA, lookup_key="uid")
    table.write(spark.range(2_000_000, numPartitions=2).toDF("uid"), "a")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        matched_df = table.lookup(
            spark.range(0, 2_000_000, 100_000).selectExpr("int(id) AS uid")
        )
        assert sorted(row.uid for row in matched_df.collect()) == list(
            range(0, 2_000_000, 100_000)
        )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "In(_bucket," in scan.metadata().apply("PushedFilters")
    assert scan.metrics().apply("numOutputRows").value() <= 0.05 * 2_000_000


@pytest.mark.parametrize("keys", [0, 300, 500, 6_000])
def test_lookup_returns_all_matches_for_any_key_count(spark, tmp_path, keys):
    table = KeyedTable(spark, str(tmp_path), AVERAGES_SCHEMA, ["uid"])
    table.write(spark.range(10_000).toDF("uid"), "a")
    assert table.lookup(spark.range(keys).toDF("uid")).count() == keys


def test_compaction_drops_expired_rows_and_supersedes_old_dirs(
    spark, tmp_path, averages
):
    for i in range(COMPACT_EVERY + 1):
        assert list_superseded_folders(spark, str(tmp_path)) == []
        table = LogTable(spark, str(tmp_path), AVERAGES_SCHEMA)
        table.write(averages((i, 0.0)), str(i), keep=F.col("uid") >= 5)
    assert collect_sorted_rows(table.read().select("uid")) == [(5,), (6,), (7,), (8,)]
    write_dirs = sorted(map(str, tmp_path.glob("0*")))
    assert (
        list_superseded_folders(spark, str(tmp_path)) == write_dirs[: COMPACT_EVERY - 1]
    )


@pytest.mark.parametrize("failures", [5, 6])
def test_failed_upsert_is_retried_five_times(
    spark, tmp_path, averages, monkeypatch, failures
):
    attempts = []
    original_write_once = storage.write_once

    def flaky_write(*args):
        attempts.append(args)
        if len(attempts) <= failures:
            raise OSError("storage is away")
        original_write_once(*args)

    monkeypatch.setattr(storage, "write_once", flaky_write)
    table = KeyedTable(spark, str(tmp_path), AVERAGES_SCHEMA, ["uid"])
    if failures == 6:
        with pytest.raises(OSError):
            table.write(averages((1, 1.0)), "a")
    else:
        table.write(averages((1, 1.0)), "a")
    assert len(attempts) == 6
    assert table.read().count() == 6 - failures


def test_audit_records_are_valid_json_partitioned_by_date(spark, tmp_path):
    orders = [(1, 'a "b"\\c 😀', timestamp_at(0.5)), (2, None, timestamp_at(-1))]
    audit_log = AuditLog(
        spark, str(tmp_path), Deployment(environment="live", company=8)
    )
    schema = "uid bigint, product string, created_at timestamp"
    audit_log.write(spark.createDataFrame(orders, schema), "a")
    record_by_partition = {
        path.name: json.loads(*read_output_lines(path))
        for path in tmp_path.glob("*/date=*")
    }
    assert record_by_partition["date=2024-01-08"] == {
        "logTimestamp": "2024-01-08T00:00:00.500Z",
        "environment": "live",
        "applicationName": " demo ",
        "domainKey": " demo domain key",
        "transactionId": " demo transaction id",
        "country": " id ",
        "company": 8,
        "branch": " demo",
        "year": 2024,
        "month": 1,
        "day": 8,
        "uid": 1,
        "product": 'a "b"\\c 😀',
    }
    assert record_by_partition["date=2024-01-07"]["product"] is None


def test_executors_print_all_rows_without_splitting_lines(spark, printed_by):
    df = spark.range(20_000, numPartitions=8).withColumn("none", F.lit(None))
    driver_lines, executor_lines = printed_by(
        lambda: ConsoleSink("id", "none").write(df, "a")
    )
    assert driver_lines == [] and sorted(executor_lines) == sorted(
        f"{i}, null" for i in range(20_000)
    )


def test_preview_prints_truncation_notice(spark, capsys):
    with setting(spark, PREVIEW_ROWS_SETTING, "2"):
        ConsoleSink("id", "id").write(spark.range(50), "a")
    first, second, notice = capsys.readouterr().out.splitlines()
    assert (first, second) == ("0, 0", "1, 1")
    assert PREVIEW_ROWS_SETTING in notice


def test_jobs_writing_to_storage_also_print_all_rows(spark, tmp_path, feed, printed_by):
    names = [f"name{i:02d}" for i in range(30)]
    feed(
        "topic_messages",
        *({"topic": "test", "payload": name.encode()} for name in names),
    )
    data_dir = feed(
        "purchases",
        *({"uid": 1, "product": n, "event_time": timestamp_at(0)} for n in names),
    )
    users_path = write_lines(
        tmp_path / "users.csv", (f"1,{name},,,,," for name in names)
    )
    for run_job in (
        lambda: topic_rewrite(spark, data_dir),
        lambda: window_contents(spark, data_dir),
        lambda: load_user_files(
            spark, users_path, FolderTopic(spark, data_dir, "topic")
        ),
    ):
        driver_lines, executor_lines = printed_by(run_job)
        assert driver_lines == []
        assert all(
            name in line
            for name, line in zip(names, sorted(executor_lines), strict=True)
        )


def test_work_dirs_are_under_checkpoint_dir(spark):
    work_dir = Path(storage.new_work_folder(spark, "test"))
    assert work_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        storage.materialize(spark.range(1), "test", str(tmp_path))
    assert (tmp_path / "kept.txt").exists()
