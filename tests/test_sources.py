"""Tests that text file and topic sources preserve row order."""

import pytest
from pyspark.errors import PySparkException

from tests.support import timestamp_at, collect_sorted_rows, setting, write_lines
from tillflow.operators.messages import with_message_text
from tillflow.sources.text import read_numbered_lines
from tillflow.sources.topics import FolderTopic, KafkaTopic, open_topic

KAFKA_RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, value binary"
)


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    line_counts = {"a.csv": 3, "b.csv": 400, "c.csv": 0, "d.csv": 90}
    for name, count in line_counts.items():
        write_lines(tmp_path / name, (f"{name} {i}" for i in range(count)))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    expected = [
        (name, f"{name} {i}") for name in line_counts for i in range(line_counts[name])
    ]
    assert collect_sorted_rows(numbered_df) == [
        (seq, *row) for seq, row in enumerate(expected, 1)
    ]


def test_folder_topic_preserves_order_within_and_across_writes(spark, tmp_path):
    def make_messages(*rows):
        return spark.createDataFrame(rows, "seq bigint, message string")

    topic = FolderTopic(spark, str(tmp_path), "test")
    topic.write(make_messages((9, "b"), (-4, "a")), "first")
    topic.write(make_messages(), "empty")
    topic.write(make_messages((-7, "c"), (1, "d")), "second")
    reopened_topic = FolderTopic(spark, str(tmp_path), "test")
    reopened_topic.write(make_messages((-7, "c"), (1, "d")), "second")
    reopened_topic.write(make_messages((0, "e"), (0, "e")).drop("seq"), "unordered")
    messages_by_seq = dict(
        collect_sorted_rows(
            with_message_text(reopened_topic.read()).select("seq", "message")
        )
    )
    assert "".join(messages_by_seq.values()) == "abcdee"


def test_open_topic_selects_backend_from_broker_address(spark, tmp_path):
    assert isinstance(open_topic(spark, str(tmp_path), "users"), FolderTopic)
    topic = open_topic(
        spark, "kafka://a.test:9092?partitions=4&maxOffsetsPerTrigger=5", "users"
    )
    assert topic.partitions == 4
    assert topic.options == {
        "kafka.bootstrap.servers": "a.test:9092",
        "maxOffsetsPerTrigger": "5",
    }


def test_kafka_partition_offsets_map_to_unique_sequence_numbers(spark):
    positions = [(0, 0), (1, 0), (0, 1), (1, 5)]
    records_df = spark.createDataFrame(
        [("t", *position, timestamp_at(0), b"x") for position in positions],
        KAFKA_RECORD_SCHEMA,
    )
    messages_df = KafkaTopic(spark, "a.test:9092", "t", partitions=2).from_records(
        records_df
    )
    assert collect_sorted_rows(messages_df) == [
        (seq, "t", timestamp_at(0), b"x") for seq in (0, 1, 2, 11)
    ]
    with pytest.raises(PySparkException, match="more than 1 partition"):
        KafkaTopic(spark, "a.test:9092", "t").from_records(records_df).collect()


def test_kafka_records_are_ordered_per_key(spark):
    rows = [(seq % 2, seq, str(seq)) for seq in reversed(range(10))]
    messages_df = spark.createDataFrame(rows, "key bigint, seq bigint, message string")
    records = KafkaTopic.to_records(messages_df).collect()
    assert [record.value for record in records if record.key == b"1"] == [
        b"1",
        b"3",
        b"5",
        b"7",
        b"9",
    ]
