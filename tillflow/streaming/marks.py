"""End-of-input and timer markers for streaming queries.

Spark signals neither event and runs no batch without new rows. Both are therefore written as marker
files to a second source, so the batches they trigger have the same replay guarantees as any other.
"""

import time
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.functions.times import to_micros
from tillflow.streaming.bookmark import JsonStateStore

_IS_END = "_end_of_input"


def now_micros() -> int:
    return time.time_ns() // 1_000


class BatchMarkers:
    def __init__(self, spark: SparkSession, job_folder: str):
        self._spark = spark
        self._folder = f"{job_folder}/ends"
        self._alarm = JsonStateStore(
            spark, f"{job_folder}/bookmarks/alarm", initial=(None, False)
        )

    def added_to(self, stream: DataFrame) -> DataFrame:
        storage.make_folder(self._spark, self._folder)
        markers_df = storage.file_stream_reader(self._spark).text(self._folder)
        is_end = (F.col("value") == "end").alias(_IS_END)
        return stream.unionByName(markers_df.select(is_end), allowMissingColumns=True)

    @staticmethod
    def taken_from(df: DataFrame) -> tuple[DataFrame, bool]:
        """Return the batch without marker rows, and whether it had an end-of-input marker."""
        is_last = df.filter(_IS_END).count() > 0
        return df.filter(F.isnull(_IS_END)).drop(_IS_END), is_last

    def end(self) -> None:
        storage.write_note(self._spark, f"{self._folder}/{uuid.uuid4().hex}", "end")

    def set_alarm(self, batch_id: str, due_at: int | None, should_wait: bool) -> None:
        self._alarm.set(batch_id, lambda: (due_at, should_wait))

    def wake(self) -> None:
        """Write a marker to trigger a batch if the timer is due."""
        due_at, _ = self._alarm.get()
        if due_at is not None and due_at <= now_micros():
            storage.write_note(self._spark, f"{self._folder}/{due_at}", "wake")

    def wait_for_alarm(self, max_wait: timedelta) -> bool:
        """Wait for the timer if it was set with `should_wait` and is due within `max_wait`."""
        due_at, should_wait = self._alarm.get()
        if (
            due_at is None
            or not should_wait
            or due_at > now_micros() + to_micros(max_wait)
        ):
            return False
        time.sleep(max(due_at - now_micros(), 0) / 1e6)
        return True
