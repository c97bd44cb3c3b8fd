"""The sink protocol and helpers shared by all sinks."""

import uuid
from collections.abc import Callable
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillflow.retry import with_retries

UPSERT_RETRIES = 5
UPSERT_RETRY_SECONDS = 0.2


class Sink(Protocol):
    def write(self, df: DataFrame, write_id: str) -> None:
        """Write `df`. After a failure, the same rows are replayed with the same `write_id`."""


def new_write_id() -> str:
    """Generate a unique ID for a write that is not a replay."""
    return f"run-{uuid.uuid4().hex[:12]}"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def retry_upsert(upsert: Callable[[], None]) -> None:
    retryable_errors = (Py4JJavaError, PySparkException, OSError)
    with_retries(upsert, retryable_errors, UPSERT_RETRIES, UPSERT_RETRY_SECONDS)
