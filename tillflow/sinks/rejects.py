"""Rejected row handling. Parsers never fail on or drop an invalid row; they set its `reason`."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.sinks.append import AppendTable
from tillflow.sinks.base import Sink
from tillflow.threads import run_concurrently

logger = logging.getLogger(__name__)


class RejectedRowError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


class FailFastSink:
    """Reject sink for strict mode that raises on the first rejected row."""

    def write(self, df: DataFrame, write_id: str) -> None:
        # Report only the reason and location, since the row's content may include a card number.
        safe_cols = [
            name
            for name in ("reason", "topic", "file_name", "seq")
            if name in df.columns
        ]
        first_row = df.select(safe_cols).first()
        if first_row is not None:
            details = ", ".join(f"{name}={first_row[name]}" for name in safe_cols)
            raise RejectedRowError(f"Bad row in strict mode: {details}")


def reject_sink(
    spark: SparkSession, path: str | None, schema: str, strict: bool = False
) -> Sink:
    """Return a fail-fast sink if `strict`, else a reject table at `path` or a new work folder."""
    if strict:
        return FailFastSink()
    path = path or storage.new_work_folder(spark, "rejects")
    logger.info("Any bad rows are set aside in %s", path)
    return AppendTable(spark, path, schema)


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNotNull())


def route_rejects(df: DataFrame, rejects: Sink, write_id: str) -> DataFrame:
    """Write rows that have a `reason` to `rejects` and return the accepted rows."""
    rejects.write(filter_rejected(df), write_id)
    return filter_accepted(df)


def write_with_rejects(df: DataFrame, sink: Sink, rejects: Sink, write_id: str) -> None:
    """Write rows that have a `reason` to `rejects` and the accepted rows to `sink`.

    In strict mode, nothing is written until all rows have passed validation.
    """
    if isinstance(rejects, FailFastSink):
        sink.write(route_rejects(df, rejects, write_id), write_id)
        return
    write_accepted = partial(sink.write, filter_accepted(df), write_id)
    write_rejected = partial(rejects.write, filter_rejected(df), write_id)
    run_concurrently(df.sparkSession, [write_accepted, write_rejected])
