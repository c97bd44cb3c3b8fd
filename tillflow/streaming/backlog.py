"""Process a large backlog in chunks, preserving feed order.

Spark can only limit a batch at file granularity, and rows in files that arrive together may be out
of order. The rows of an oversized batch are therefore numbered and staged once, partitioned by
chunk. Progress is checkpointed after each chunk.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.operators.ordered import running_count, scan
from tillflow.streaming.bookmark import JsonStateStore


class FeedOrder(NamedTuple):
    """A feed's sort columns. In a multi-feed stream, `feed` is the column identifying the feed."""

    columns: Sequence[str]
    feed: str | None = None


BY_SEQ = FeedOrder(["seq"])
BY_ARRIVAL = FeedOrder(["arrived_at", "seq"])
BY_TOPIC_OFFSET = FeedOrder(["seq"], "topic")


class BatchChunk(NamedTuple):
    rows: DataFrame
    id: str
    rows_left: int


class BatchSplitter:
    """Splits batches into chunks of up to `chunk_size` rows per feed, set globally or by feed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: FeedOrder,
        chunk_size: int | Mapping[str, int],
    ):
        self._path = path
        self._order = order
        self._feeds = [order.feed] if order.feed else []
        self._part_rows = chunk_size
        self._progress = JsonStateStore(spark, f"{path}/progress")
        self._copies = storage.TrackedFolders(spark)

    def parts(self, df: DataFrame, batch_id: str) -> Iterator[BatchChunk]:
        """Yield the unprocessed chunks. Each is marked complete when the next is requested."""
        plan = self._progress.get()
        if plan is None or plan["batch"] != batch_id:
            plan = self._progress.set(batch_id, lambda: self._plan(df, batch_id))
        num_chunks = max(
            (math.ceil(count / size) for _, count, size in plan["feeds"]), default=0
        )
        if num_chunks <= 1:
            yield BatchChunk(df, batch_id, 0)
            return
        staging_path = f"{self._path}/{batch_id}"
        reader = df.sparkSession.read.schema(df.schema)
        for chunk_no in range(plan["done"] + 1, num_chunks + 1):
            self._copies.write(
                staging_path, lambda path: self._write_parts(df, plan["feeds"], path)
            )
            rows_left = sum(
                max(count - chunk_no * size, 0) for _, count, size in plan["feeds"]
            )
            chunk = BatchChunk(
                reader.parquet(f"{staging_path}/part={chunk_no}"),
                f"{batch_id}-{chunk_no:06d}",
                rows_left,
            )
            yield chunk
            self._progress.set(chunk.id, partial(dict, plan, done=chunk_no))
        self._copies.discard_all_but(set())

    def _plan(self, df: DataFrame, batch_id: str) -> dict:
        def get_chunk_size(feed: str | None) -> int:
            sizes = self._part_rows
            return sizes[feed] if isinstance(sizes, Mapping) else sizes

        count_rows = df.groupBy(*self._feeds).count().collect()
        feed_counts = (
            (row[0] if self._feeds else None, row["count"]) for row in count_rows
        )
        feeds = [(feed, count, get_chunk_size(feed)) for feed, count in feed_counts]
        return {"batch": batch_id, "feeds": feeds, "done": 0}

    def _write_parts(self, df: DataFrame, feeds: Sequence[Sequence], path: str) -> None:
        feed = F.col(self._order.feed) if self._feeds else F.lit(None)
        chunk_size = F.coalesce(
            *(F.when(feed.eqNullSafe(name), size) for name, _, size in feeds)
        )
        numbered_df = scan(df, self._feeds, self._order.columns, part=running_count())
        chunked_df = numbered_df.withColumn("part", F.ceil(F.col("part") / chunk_size))
        chunked_df.write.partitionBy("part").parquet(path)
