"""Tumbling windows that are each emitted once, including those still open at the end of input.

A window closes once a row arrives whose time is at least `delay` past its end. Run these with
`Job.run_to_end`, whose final batch closes the remaining windows. The watermark is stored separately
from the window contents, so a job resumed after that final batch doesn't reopen closed windows.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import to_micros
from tillflow.operators.lateness import with_watermark
from tillflow.streaming.carry import is_before, max_timestamp_micros
from tillflow.streaming.job import Batch, Job


class WindowBuffer:
    """Buffers the rows of open windows. `schema` must include `window_start`."""

    _clock_column = "window_start"

    def __init__(
        self, job: Job, schema: str, size: timedelta, delay: timedelta = timedelta()
    ):
        job.pin(window=size)
        self._held = job.state("open_window", schema)
        self._first_open = job.bookmark("first_open_window", initial=-math.inf)
        self._size = size
        self._delay = delay

    def closed_earlier(self, batch: Batch) -> Column:
        """Return whether a row's window had closed before this batch."""
        return is_before("window_start", self._first_open.get(before=batch.id))

    def on_time(self, batch: Batch) -> DataFrame:
        """Assign the batch's rows to event-time windows and drop late data, evaluated per row."""
        is_late = F.col("is_late") | self.closed_earlier(batch)
        return with_watermark(batch.rows, self._size).filter(~is_late)

    def advance(self, batch: Batch, df: DataFrame) -> DataFrame:
        """Add the rows of `df` to their windows and return the contents of the closed windows."""
        buffered_df = self._held.read(before=batch.id)
        windows_df = batch.cache(
            self._combine(df.select(buffered_df.columns).unionByName(buffered_df))
        )
        first_open = self._first_open.set(
            batch.id, lambda: self._first_open_after(batch, windows_df)
        )
        is_closed = is_before("window_start", first_open)
        batch.save(windows_df.filter(~is_closed), self._held, replace=True)
        return windows_df if batch.is_last else windows_df.filter(is_closed)

    def _first_open_after(self, batch: Batch, windows_df: DataFrame) -> float:
        previous = self._first_open.get(before=batch.id)
        size = to_micros(self._size)
        max_time = max_timestamp_micros(windows_df, self._clock_column)
        if math.isinf(max_time):
            return previous
        watermark = (
            max_time + size if batch.is_last else max_time - to_micros(self._delay)
        )
        return max(previous, watermark // size * size)

    def _combine(self, df: DataFrame) -> DataFrame:
        return df


class WindowCounts(WindowBuffer):
    """Stores a `total` count per window and string column `key` instead of the raw rows."""

    def __init__(
        self, job: Job, key: str, size: timedelta, delay: timedelta = timedelta()
    ):
        super().__init__(
            job, f"window_start timestamp, {key} string, total bigint", size, delay
        )
        self._key = key

    def advance(self, batch: Batch, df: DataFrame) -> DataFrame:
        return super().advance(batch, df.withColumn("total", F.lit(1)))

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", self._key).agg(F.sum("total").alias("total"))


class WindowSpend(WindowBuffer):
    """Aggregates `purchases` and `amount` per window and buyer. `clock` drives the watermark."""

    _clock_column = "clock"

    def __init__(self, job: Job, size: timedelta, delay: timedelta):
        agg_schema = "purchases bigint, amount double, clock timestamp"
        super().__init__(
            job, f"window_start timestamp, uid bigint, {agg_schema}", size, delay
        )

    def advance(self, batch: Batch, df: DataFrame) -> DataFrame:
        return super().advance(batch, df.withColumn("purchases", F.lit(1)))

    def _combine(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("purchases", "amount"))
        return df.groupBy("window_start", "uid").agg(
            *sums, F.max("clock").alias("clock")
        )
