"""Helpers for keeping streaming state in tables.

A stateful function such as `applyInPandasWithState` passes all rows of a key through one Python
task. The jobs here keep their state in tables instead. Each micro-batch reads the state of its keys
as extra rows, runs the same operator as a batch job would, and writes back what changed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_SEQ = -(2**63)


def union_with_state(new_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Union new rows, flagged `is_new`, with state rows from earlier batches.

    Missing columns are filled with null, except that the state's `seq` defaults to `_MIN_SEQ`.
    """
    if "seq" not in state_df.columns:
        state_df = state_df.withColumn("seq", F.lit(_MIN_SEQ))
    return new_df.withColumn("is_new", F.lit(True)).unionByName(
        state_df.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )


def time_literal(epoch_micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def is_before(col_name: str, epoch_micros: float) -> Column:
    """Return a pushdown-friendly filter for timestamps before a cutoff, which may be infinite."""
    if math.isinf(epoch_micros):
        return F.lit(epoch_micros > 0)
    return F.col(col_name) < time_literal(epoch_micros)


def backdate_state(state_df: DataFrame) -> DataFrame:
    """Backdate state rows so that they sort before all new rows, including late arrivals."""
    return state_df.withColumn("arrived_at", time_literal(_MIN_SEQ // 2))


def max_timestamp_micros(df: DataFrame, col_name: str) -> float:
    """Return a timestamp column's maximum in epoch microseconds, or `-inf` if it has no values."""
    latest = df.agg(F.unix_micros(F.max(col_name))).first()[0]
    return -math.inf if latest is None else latest
