"""End-to-end CLI tests on small files. Users and card numbers are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import (
    read_output_lines,
    collect_sorted_rows,
    sample_dir,
    write_lines,
)
from tillflow.cli import main
from tillflow.operators.messages import with_message_text
from tillflow.sources.topics import FolderTopic

USERS = [
    "id,first_name,last_name,email,gender,ip_address,address",
    '+01,Ada,"O\'Lo",a@x.test,,192.0.2.1,1 Elm Row',
    '2,Bo,Vo,b@x.test,other,192.0.2.2,"2, Oak"',
]
PURCHASES = [
    f"1,1000000000000001,9 Bill Road,${n},lamp,1706176974" for n in range(1, 26)
]


@pytest.fixture
def run(printed_by):
    """Run a CLI command and return the lines it prints."""

    def run_command(*args) -> list[str]:
        driver_lines, task_lines = printed_by(lambda: main(list(map(str, args))))
        return driver_lines + task_lines

    return run_command


@pytest.fixture
def published(spark, tmp_path):
    def read_messages(topic: str) -> list[str]:
        messages_df = with_message_text(
            FolderTopic(spark, str(tmp_path / "broker"), topic).read()
        )
        return [
            message
            for _, message in collect_sorted_rows(messages_df.select("seq", "message"))
        ]

    return read_messages


@pytest.mark.parametrize(
    ("command", "lines", "expected"),
    [
        ("copy", ["b", "", ' "é",\t', "b"], ["", ' "é",\t', "b", "b"]),
        ("copy-feed", ["b", "", "b"], ["", "b", "b"]),
        (
            "filter-tokens",
            ["Knots, 1234, Sea\t", "1e10,0x10,,", "😀😀"],
            ["0x10", "Knots", "😀😀"],
        ),
        (
            "word-count",
            ["a", "b", "a", "a b", "A", ""],
            ["1", "A1", "a b1", "a1", "a2", "b1"],
        ),
        ("every-fifth", ["a"] * 12 + ["b"] * 4, ["a10", "a5"]),
        ("every-fifth --keep-history --every 4", ["a"] * 9, ["a4", "a8"]),
        ("windowed-count", ["a", "b", "a"], ["a2", "b1"]),
    ],
)
def test_text_commands_write_or_print(run, tmp_path, command, lines, expected):
    with pytest.raises(SystemExit, match="2"):
        run(*command.split())
    source = write_lines(tmp_path / "in.txt", lines)
    assert sorted(run(*command.split(), "--input", source)) == expected
    assert run(*command.split(), "--input", source, "--output", tmp_path / "out") == []
    assert read_output_lines(tmp_path / "out") == expected


@pytest.mark.parametrize(
    "name", ["names,2024.txt", "a[1].txt", "{a,b}*.txt", "day[1]/a?.txt"]
)
def test_file_names_are_not_treated_as_globs(run, tmp_path, name):
    source = write_lines(tmp_path / name, ["a", "b"])
    for decoy in ("names", "a1.txt", "day1/ab.txt"):
        write_lines(tmp_path / decoy, ["decoy"])
    assert (
        run("copy-feed", "--input", source)
        == run("copy", "--input", source)
        == ["a", "b"]
    )


def test_directory_names_are_not_treated_as_globs(run, tmp_path):
    write_lines(tmp_path / "day[1]" / "a,b{.txt", ["a"])
    assert run("copy-feed", "--input", tmp_path / "day[1]") == ["a"]


def test_streaming_command_resumes_on_rerun_unless_options_change(run, tmp_path):
    command = ["every-fifth", "--input", tmp_path / "in", "--output", tmp_path / "out"]
    for name in ("1.txt", "2.txt"):
        write_lines(tmp_path / "in" / name, ["a"] * 6)
        run(*command)
    assert read_output_lines(tmp_path / "out") == ["a10", "a5"]
    with pytest.raises(SystemExit, match="started with keep_history=False"):
        run(*command, "--keep-history")


def test_split_parity(spark, run, tmp_path):
    source = write_lines(
        tmp_path / "in.txt", ["-3", "-2", "0", "+007", "", "2147483648"]
    )
    command = ["split-parity", "--input", source, "--output", tmp_path / "out"]
    with pytest.raises(SystemExit, match="bad_integer"):
        run(*command, "--strict")
    run(*command, "--rejects", tmp_path / "bad")
    assert read_output_lines(tmp_path / "out" / "route=even") == ["-2", "0"]
    assert read_output_lines(tmp_path / "out" / "route=odd") == ["-3", "7"]
    rejects_df = spark.read.parquet(str(tmp_path / "bad")).select("line")
    assert collect_sorted_rows(rejects_df) == [("",), ("2147483648",)]


def test_load_users(spark, run, tmp_path, published):
    source = write_lines(tmp_path / "users.csv", USERS)
    command = ["load-users", "--input", source, "--broker", tmp_path / "broker"]
    with pytest.raises(SystemExit, match="file_name=users.csv"):
        run(*command, "--strict")
    assert published("users") == []
    printed = run(*command, "--rejects", tmp_path / "bad")
    assert printed == ["1, Ada, O'Lo, a@x.test, , 192.0.2.1, 1 Elm Row"]
    assert published("users") == ["1,Ada,O'Lo,a@x.test,,192.0.2.1,1 Elm Row"]
    rejects_df = spark.read.parquet(str(tmp_path / "bad")).select("seq", "reason")
    assert collect_sorted_rows(rejects_df) == [
        (1, "bad_integer"),
        (3, "comma_in_value"),
    ]


def test_purchases_ship_when_user_record_arrives_late(run, tmp_path, published):
    broker_args = ["--broker", tmp_path / "broker"]
    serve_command = ["serve-orders", *broker_args, "--job-folder", tmp_path / "job"]
    audit_args = ["--audit-log", tmp_path / "audit", "--audit-company", 8]
    run(
        "load-purchases",
        "--input",
        write_lines(tmp_path / "p.csv", PURCHASES[:2]),
        *broker_args,
    )
    run(*serve_command, *audit_args)
    assert published("transportOrders") == []
    run("load-users", "--input", write_lines(tmp_path / "u.csv", USERS), *broker_args)
    run(*serve_command, *audit_args)
    records = [json.loads(line) for line in read_output_lines(tmp_path / "audit")]
    assert [record["company"] for record in records] == [8, 8]
    orders = [f"1,1 Elm Row,lamp,{record['logTimestamp']}" for record in records]
    assert published("transportOrders") == orders


def test_deploy_is_idempotent(run, tmp_path):
    command = [
        *("deploy", "--users", write_lines(tmp_path / "u.csv", USERS)),
        *("--purchases", write_lines(tmp_path / "p.csv", PURCHASES)),
        *("--broker", tmp_path / "broker", "--job-folder", tmp_path / "job"),
    ]
    assert run(*command) == run(*command) == ["1, 25, 15.5"]
    assert run("export-averages", "--job-folder", tmp_path / "job") == [
        "uid, average",
        "1, 15.5",
    ]


def test_deploy_with_first_pairing_writes_summary(spark, run, tmp_path):
    printed = run(
        *("deploy", "--users", write_lines(tmp_path / "u.csv", USERS)),
        *("--purchases", write_lines(tmp_path / "p.csv", PURCHASES)),
        *("--broker", tmp_path / "broker", "--job-folder", tmp_path / "job"),
        *("--pairing", "first", "--output", tmp_path / "out", "--batch-rows", 13),
    )
    [(uid, address, product, order_count, average)] = collect_sorted_rows(
        pq.read_table(tmp_path / "out")
    )
    assert (uid, address, product, average) == (1, "1 Elm Row", "lamp", 15.5)
    assert order_count in (1, 25) and printed == []
    assert run("list-superseded", "--job-folder", tmp_path / "job") == []


def test_order_service_writes_averages_to_database(spark, run, tmp_path, database):
    broker_args = ["--broker", tmp_path / "broker"]
    run(
        "load-purchases",
        "--input",
        write_lines(tmp_path / "p.csv", PURCHASES),
        *broker_args,
    )
    url = database.getMetaData().getURL()
    run(
        "serve-orders",
        *broker_args,
        "--jdbc-url",
        url,
        "--job-folder",
        tmp_path / "job",
    )
    assert collect_sorted_rows(spark.read.jdbc(url, "averages")) == [
        (1, 15.5),
        (2, 2.0),
    ]


def test_topic_commands(spark, run, tmp_path, published):
    broker_args = ["--broker", tmp_path / "broker"]
    messages_df = spark.createDataFrame(
        [("1,a,b,c,d,e,f",), ("cut",)], "message string"
    )
    for topic in ("test", "users"):
        FolderTopic(spark, str(tmp_path / "broker"), topic).write(messages_df, "given")

    rewritten = ["processed:1,a,b,c,d,e,f", "processed:cut"]
    assert (
        sorted(run("rewrite-topic", *broker_args))
        == sorted(published("test-out"))
        == rewritten
    )

    archive_command = [
        "archive-topic",
        *broker_args,
        "--topic",
        "users",
        "--job-folder",
        tmp_path / "archive",
    ]
    with pytest.raises(SystemExit, match="too_few_fields"):
        run(*archive_command, "--strict")
    run(*archive_command)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/archive/output/users").select("id")
    ) == [(1,)]

    run("quarantine", *broker_args, "--job-folder", tmp_path / "bad")
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad/output/quarantine")
    assert collect_sorted_rows(quarantined_df.select("topic", "payload")) == [
        ("users", b"cut")
    ]


def test_query_prints_or_writes_result(run, tmp_path):
    command = ["query", "lateness_tradeoff", "--data", sample_dir("sf0.001")]
    header, *rows = run(*command)
    assert header == "delay_seconds, dropped, buyers, dropped_amount"
    run(*command, "--output", tmp_path / "out")
    assert pq.read_table(tmp_path / "out").num_rows == len(rows) == 7
