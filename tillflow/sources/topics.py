"""Message topics backed by Kafka or a folder.

Reads return `seq, topic, arrived_at, payload`, starting from the earliest offset. A topic is also
a sink for rows with a string `message` column. If the rows also have `key` and `seq` columns,
messages are published in `seq` order within each key.
"""

from collections.abc import Mapping
from functools import reduce
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sinks.append import AppendTable
from tillflow.sources.tables import SCHEMAS


class FolderTopic:
    """Parquet-backed topic for one producer at a time. Offsets increase but may have gaps."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.name = name
        self._table = AppendTable(spark, f"{root}/{name}", SCHEMAS["topic_messages"])
        self._last_write_id: str | None = None
        self._known_end: int | None = None

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        return self._table.stream(max_bytes)

    def write(self, df: DataFrame, write_id: str) -> None:
        """Publish `df` without a shuffle. Offsets, not file layout, determine message order."""
        if self._table.has(write_id):
            # A previous attempt committed before failing, so the max offset must be recomputed.
            self._last_write_id = None
            return
        messages = df.select(
            self._offsets(df).alias("seq"),
            F.lit(self.name).alias("topic"),
            F.current_timestamp().alias("arrived_at"),
            F.col("message").cast("binary").alias("payload"),
        )
        self._table.write(messages, write_id)
        self._last_write_id = write_id

    def _offsets(self, df: DataFrame) -> Column:
        """Assign offsets above the topic's max offset. In an empty topic, rows keep their `seq`."""
        max_offset = self._end()
        if "seq" not in df.columns:
            return F.monotonically_increasing_id() + (
                0 if max_offset is None else max_offset + 1
            )
        if max_offset is None:
            return F.col("seq")
        return F.col("seq") - df.agg(F.min("seq")).scalar() + (max_offset + 1)

    def _end(self) -> int | None:
        """Return the max offset, scanning the whole topic only if the last write is unknown."""
        df = (
            self._table.read_write(self._last_write_id)
            if self._last_write_id
            else self.read()
        )
        max_offset = df.agg(F.max("seq")).first()[0]
        if max_offset is not None:
            self._known_end = max_offset
        return self._known_end


class KafkaTopic:
    """Kafka topic with at-least-once writes. Requires Spark's Kafka connector on the classpath.

    Offsets are unique only within a partition, so `seq` interleaves the offsets of up to
    `partitions` partitions. For a single-partition topic, `seq` equals the offset.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        partitions: int = 1,
        options: Mapping[str, str] | None = None,
    ):
        self.name = name
        self.partitions = partitions
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
        self._spark = spark

    def read(self) -> DataFrame:
        return self._load(self._spark.read)

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream the topic. `max_bytes` is ignored; use `maxOffsetsPerTrigger` to limit batches."""
        return self._load(self._spark.readStream)

    def write(self, df: DataFrame, write_id: str) -> None:
        self.to_records(df).write.format("kafka").options(
            topic=self.name, **self.options
        ).save()

    def _load(self, reader) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }
        return self.from_records(reader.format("kafka").options(**options).load())

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka connector records to the message schema."""
        partition = F.when(
            F.col("partition") < self.partitions, F.col("partition")
        ).otherwise(
            F.raise_error(
                f"Topic {self.name} has more than {self.partitions} partition(s)"
            )
        )
        return records.select(
            (F.col("offset") * self.partitions + partition).alias("seq"),
            "topic",
            F.col("timestamp").alias("arrived_at"),
            F.col("value").alias("payload"),
        )

    @staticmethod
    def to_records(df: DataFrame) -> DataFrame:
        """Convert messages to Kafka connector records.

        Kafka preserves order only per producer, so ordered messages are repartitioned by key.
        """
        value = F.col("message").cast("binary").alias("value")
        if "key" not in df.columns:
            return df.select(value)
        if "seq" in df.columns:
            df = df.repartition("key").sortWithinPartitions("seq")
        return df.select(F.col("key").cast("string").cast("binary"), value)


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, broker: str, name: str) -> Topic:
    """Open a topic. `broker` is `kafka://host:port[?partitions=N&option=value]` or a folder."""
    url = urlsplit(broker)
    if url.scheme != "kafka":
        return FolderTopic(spark, broker, name)
    options = dict(parse_qsl(url.query))
    partitions = int(options.pop("partitions", 1))
    return KafkaTopic(spark, url.netloc, name, partitions, options)


def stream_topics(
    spark: SparkSession, broker: str, *names: str, max_bytes: int | None = None
) -> DataFrame:
    """Union several topics into one stream. With `max_bytes`, batches may be out of order."""
    streams = (open_topic(spark, broker, name).stream(max_bytes) for name in names)
    return reduce(DataFrame.union, streams)
