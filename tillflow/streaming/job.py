"""Storage layout, configuration and lifecycle of a streaming job."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial
from threading import Event, Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession

from tillflow import storage, threads
from tillflow.operators.skew import shuffle_partitions
from tillflow.retry import with_retries
from tillflow.sinks.append import AppendTable
from tillflow.sinks.base import Sink, new_write_id
from tillflow.sinks.keyed import KeyedTable, LogTable
from tillflow.sinks.rejects import RejectedRowError, FailFastSink
from tillflow.streaming.backlog import BatchSplitter, FeedOrder
from tillflow.streaming.bookmark import JsonStateStore
from tillflow.streaming.marks import BatchMarkers, now_micros

# Default Spark configuration for streaming queries. Session settings take precedence.
STREAM_DEFAULTS = {
    # Keep Spark's state off-heap in RocksDB, with changelog checkpointing and no row counting.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Unlike the default type, this one has statistics, enabling data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce the partitions of cached DataFrames, so small batches write few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

DEFAULT_INTERVAL = timedelta(seconds=1)

# A feed that delivers no rows for this long is considered idle and no longer blocks other feeds.
QUIET_TIME = timedelta(seconds=5)

# Default batch size limits when processing a backlog, per shuffle partition of the session.
BATCH_ROWS_PER_PARTITION = 2_000_000
BATCH_BYTES_PER_PARTITION = 128 * 2**20

_CANCEL_POLL_SECONDS = 1
_settings_lock = Lock()


class JobChangedError(ValueError):
    """A job's folder contains state written with a different configuration."""


class JobCancelled(Exception):
    """Prevents Spark from committing a batch that a cancelled job left unfinished."""


@dataclass
class Batch:
    """One micro-batch. `id` is stable across replays; `is_last` marks the end of the input.

    `rows_left` is the backlog remaining after this batch. A step that buffers rows may set
    `wake_at` to trigger a batch at that time, even without new rows, and `waits_for_wake` if a
    scheduled run should wait a few seconds for that timer. Times are in epoch microseconds.
    """

    rows: DataFrame
    id: str
    is_last: bool = False
    rows_left: int = 0
    started_at: int = field(default_factory=now_micros)
    wake_at: int | None = None
    waits_for_wake: bool = False
    _cached: list[DataFrame] = field(default_factory=list)
    _pool: ThreadPoolExecutor = field(default_factory=ThreadPoolExecutor)
    _saves: list[Future[None]] = field(default_factory=list)

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a reused DataFrame until the batch finishes."""
        self._cached.append(df.persist())
        return df

    def emit(self, df: DataFrame, *sinks: Sink) -> None:
        """Write `df` to each sink as this batch's output."""
        writes = [partial(sink.write, df, self.id) for sink in sinks]
        threads.run_concurrently(df.sparkSession, writes)

    def save(
        self,
        df: DataFrame,
        state: LogTable,
        replace: bool = False,
        keep: Column | None = None,
    ) -> None:
        """Write `df` to a state table asynchronously; `replace` overwrites the table's contents.

        The step must read that table only with `before=batch.id`, which returns the same rows
        whether or not the write has finished. The batch waits for the write and fails if it fails.
        """
        write_fn = state.replace if replace else partial(state.write, keep=keep)
        write = partial(write_fn, df, self.id)
        self._saves.append(threads.start(self._pool, df.sparkSession, write))

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *exc_details) -> None:
        self._pool.shutdown()
        while self._cached:
            self._cached.pop().unpersist()
        if exc_type is None:
            for future in self._saves:
                future.result()


Step = Callable[[Batch], None]


def make_write_step(*sinks: Sink) -> Step:
    """Return a step that writes each batch to `sinks` unchanged."""
    return lambda batch: batch.emit(batch.rows, *sinks)


@dataclass(frozen=True)
class Job:
    """Configures and runs a streaming job, with its checkpoint, state and tables in one folder.

    Running a job again with the same folder resumes it. Nothing there is removed when it stops.

    Attributes:
        follow: Run continuously instead of stopping once all available input is processed.
        interval: Trigger interval, and therefore checkpoint interval, when `follow` is set.
            None uses the default of the specific job, which for most is one second.
        input_complete: When `follow` is off, treat the available input as complete, which closes
            open windows and flushes buffered rows; any further input for those windows is late.
            Disable it for scheduled runs on an unbounded feed.
        max_feed_lag: Maximum assumed lag of either feed, in jobs that merge two unbounded feeds by
            arrival time. With None they wait for a feed until it is idle.
        batch_rows: Number of backlog rows per feed that an order-dependent job processes before
            saving its progress; either a single number or one per topic.
        batch_bytes: The equivalent for other jobs, in bytes of whole files. By default both limits
            scale with the session's shuffle partitions.
        strict: Fail on an invalid row instead of quarantining it.
        restarts: Maximum number of retries of a failed run, `restart_delay` apart.
    """

    spark: SparkSession
    folder: str
    follow: bool = False
    interval: timedelta | None = None
    input_complete: bool = True
    max_feed_lag: timedelta | None = None
    batch_rows: int | Mapping[str, int] | None = None
    batch_bytes: int | None = None
    strict: bool = False
    restarts: int = 3
    restart_delay: timedelta = timedelta(milliseconds=100)
    _cancelled: Event = field(default_factory=Event, repr=False)

    @classmethod
    def one_off(cls, spark: SparkSession) -> "Job":
        """Return a job in a new work folder, which reads its input from the beginning."""
        return cls(spark, storage.new_work_folder(spark, "job"))

    @property
    def id(self) -> str:
        """Prefix of this job's write IDs. A new folder gets a new ID, even for the same outputs."""
        return self.remember("id", new_write_id)

    @property
    def will_end(self) -> bool:
        return self.input_complete and not self.follow

    @property
    def max_bytes(self) -> int:
        return self.batch_bytes or BATCH_BYTES_PER_PARTITION * shuffle_partitions(
            self.spark
        )

    def output_path(self, name: str) -> str:
        return f"{self.folder}/output/{name}"

    def table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, self.output_path(name), schema)

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.output_path(name), schema, keys)

    def rejects(self, name: str, schema: str) -> Sink:
        return FailFastSink() if self.strict else self.table(name, schema)

    def state(self, name: str, schema: str, lookup_key: str | None = None) -> LogTable:
        return LogTable(self.spark, f"{self.folder}/state/{name}", schema, lookup_key)

    def keyed_state(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/state/{name}", schema, keys)

    def bookmark(self, name: str, initial: object = None) -> JsonStateStore:
        return JsonStateStore(self.spark, f"{self.folder}/bookmarks/{name}", initial)

    def note(self, name: str, text: str) -> None:
        """Persist a metadata string for later runs. The first write to each name wins."""
        storage.write_note(self.spark, f"{self.folder}/notes/{name}", text)

    def recall(self, name: str) -> str | None:
        path = f"{self.folder}/notes/{name}"
        return (
            storage.read_text_file(self.spark, path)
            if storage.exists(self.spark, path)
            else None
        )

    def remember(self, name: str, default_factory: Callable[[], str]) -> str:
        """Get or create a persisted value, for settings that must not change between runs."""
        text = self.recall(name)
        if text is None:
            text = default_factory()
            self.note(name, text)
        return text

    def pin(self, **choices: object) -> None:
        """Record the settings that the state depends on, and fail if a resumed job changes them."""
        for name, value in choices.items():
            stored = self.remember(name, partial(str, value))
            if stored != str(value):
                raise JobChangedError(
                    f"The job in {self.folder} was started with {name}={stored}; "
                    f"use another folder for {name}={value}"
                )

    def cancel(self) -> None:
        """Stop the job after the current batch, keeping its progress. Thread-safe."""
        self._cancelled.set()

    def run(
        self, stream: DataFrame, step: Step, order: FeedOrder | None = None
    ) -> None:
        """Call `step` for every micro-batch of a stateless `stream`, resuming from the checkpoint.

        If `order` is given, a backlog larger than `batch_rows` is split into batches in that order.
        """
        self._run_with_restarts(stream, self._in_parts(step, order), "append")

    def run_aggregation(self, stream: DataFrame, step: Step, output_mode: str) -> None:
        """Run a stream that aggregates in Spark's state store, in the given output mode.

        Spark only updates that state when a batch is evaluated, so every batch is materialized,
        even a replayed one whose sinks don't need its rows.
        """

        def materialize_and_run(batch: Batch) -> None:
            # Spark 4.1 fails to cache a batch that it knows to be sorted; `coalesce` hides that.
            batch.rows = batch.cache(
                batch.rows.coalesce(shuffle_partitions(self.spark))
            )
            batch.rows.count()
            step(batch)

        self._run_with_restarts(stream, materialize_and_run, output_mode)

    def run_first(self, history_df: DataFrame, step: Step) -> None:
        """Backfill by running `step` on `history_df` as the first batch, unless already done."""
        if self.recall("history") is not None:
            return
        with Batch(history_df, f"{self.id}-history") as batch:
            step(batch)
        self.note("history", "done")

    def run_to_end(
        self,
        stream: DataFrame,
        step: Step,
        rate_limited: bool = True,
        order: FeedOrder | None = None,
    ) -> None:
        """Run a step that buffers rows, and flush it with a final batch once the input is complete.

        A stream that is not `rate_limited` reads all available input in one batch. That batch also
        includes the end-of-input marker, which avoids buffering rows only to flush them at once.
        On an unbounded input, the step can schedule extra batches with `wake_at`.
        """
        markers = BatchMarkers(self.spark, self.folder)

        def run_and_set_timer(batch: Batch) -> None:
            step(batch)
            markers.set_alarm(batch.id, batch.wake_at, batch.waits_for_wake)

        run_sub_batches = self._in_parts(run_and_set_timer, order)

        def strip_markers_and_run(batch: Batch) -> None:
            batch.rows, batch.is_last = markers.taken_from(batch.cache(batch.rows))
            run_sub_batches(batch)

        run = partial(
            self._run_with_restarts,
            markers.added_to(stream),
            strip_markers_and_run,
            "append",
        )
        if self.follow:
            run(while_running=markers.wake)
        elif self.input_complete:
            if rate_limited:
                run()
            if not self._cancelled.is_set():
                markers.end()
                run()
        else:
            markers.wake()
            run()
            if markers.wait_for_alarm(QUIET_TIME):
                markers.wake()
                run()

    def _in_parts(self, step: Step, order: FeedOrder | None) -> Step:
        if order is None:
            return step
        batch_size = self.batch_rows or BATCH_ROWS_PER_PARTITION * shuffle_partitions(
            self.spark
        )
        splitter = BatchSplitter(
            self.spark, f"{self.folder}/backlog", order, batch_size
        )

        def run_sub_batches(batch: Batch) -> None:
            for df, sub_batch_id, rows_left in splitter.parts(batch.rows, batch.id):
                self._stop_if_cancelled()
                is_last = batch.is_last and not rows_left
                with Batch(
                    df, sub_batch_id, is_last, rows_left, batch.started_at
                ) as sub_batch:
                    step(sub_batch)

        return run_sub_batches

    def _stop_if_cancelled(self) -> None:
        if self._cancelled.is_set():
            raise JobCancelled(
                f"The job was cancelled; its progress is saved in {self.folder}"
            )

    def _run_with_restarts(
        self,
        stream: DataFrame,
        step: Step,
        output_mode: str,
        while_running: Callable[[], object] = lambda: None,
    ) -> None:
        with_retries(
            lambda: self._run_once(stream, step, output_mode, while_running),
            (StreamingQueryException,),
            self.restarts,
            self.restart_delay.total_seconds(),
        )

    def _run_once(
        self,
        stream: DataFrame,
        step: Step,
        output_mode: str,
        while_running: Callable[[], object],
    ) -> None:
        job_id, batch_lock = self.id, Lock()
        rejections: list[RejectedRowError] = []

        def run_batch(df: DataFrame, epoch_id: int) -> None:
            try:
                with batch_lock, Batch(df, f"{job_id}-{epoch_id:08d}") as batch:
                    self._stop_if_cancelled()
                    step(batch)
            except RejectedRowError as rejection:
                rejections.append(rejection)
                raise

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
        if self.follow:
            seconds = (self.interval or DEFAULT_INTERVAL).total_seconds()
            writer = writer.trigger(processingTime=f"{seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        with _stream_defaults(self.spark):
            query = writer.start(checkpointLocation=f"{self.folder}/progress")
        try:
            while not (
                self._cancelled.is_set() or query.awaitTermination(_CANCEL_POLL_SECONDS)
            ):
                while_running()
            # On cancellation, wait for the in-flight batch so that a restart can't overlap it.
            with batch_lock:
                pass
        except StreamingQueryException as exc:
            # Don't retry on a rejected row, since it would fail every restart as well.
            if rejections:
                raise rejections[0] from exc
            if not self._cancelled.is_set():
                raise
        finally:
            query.stop()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply the defaults only while a query starts, which is when it copies the session config."""
    with _settings_lock:
        unset_keys = [
            key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STREAM_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
