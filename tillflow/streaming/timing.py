"""Timing metrics for each stage of a micro-batch."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.sinks.base import Sink
from tillflow.streaming.carry import time_literal
from tillflow.streaming.job import Batch

logger = logging.getLogger(__name__)

TIMING_SCHEMA = (
    "batch_id string, stage string, started_at timestamp, millis double, records bigint"
)


@dataclass
class Stage:
    """One timed stage. The code being timed sets `records` to its output row count."""

    name: str
    started_micros: int
    millis: float = 0.0
    records: int = 0


class StageTimer:
    """Times the stages of one batch. Spark is lazy, so each stage has to end in an action."""

    def __init__(self, batch: Batch):
        self._batch = batch
        self._stages: list[Stage] = []

    @contextmanager
    def stage(self, name: str) -> Iterator[Stage]:
        stage = Stage(name, time.time_ns() // 1_000)
        start = time.perf_counter()
        yield stage
        stage.millis = (time.perf_counter() - start) * 1_000
        self._stages.append(stage)
        logger.info(
            "%s %s: %d records, %.0f ms",
            self._batch.id,
            name,
            stage.records,
            stage.millis,
        )

    def save(self, sink: Sink) -> None:
        def to_struct(stage: Stage) -> Column:
            return F.struct(
                F.lit(self._batch.id).alias("batch_id"),
                F.lit(stage.name).alias("stage"),
                time_literal(stage.started_micros).alias("started_at"),
                F.lit(stage.millis).alias("millis"),
                F.lit(stage.records).alias("records"),
            )

        single_row_df = self._batch.rows.sparkSession.range(1, numPartitions=1)
        self._batch.emit(
            single_row_df.select(F.inline(F.array(*map(to_struct, self._stages)))), sink
        )
