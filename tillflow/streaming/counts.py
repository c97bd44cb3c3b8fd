"""Streaming counters. Each batch is pre-aggregated by key, so a hot key becomes a single row."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import to_micros
from tillflow.operators.idle import count_since_idle
from tillflow.operators.lines import explode_crossed_thresholds
from tillflow.sinks.keyed import KeyedTable
from tillflow.streaming.carry import is_before, max_timestamp_micros, union_with_state
from tillflow.streaming.job import Batch, Job


def add_to_stored_totals(
    batch: Batch, table: KeyedTable, increments_df: DataFrame
) -> DataFrame:
    """Sum the non-key columns of `increments_df` by key and add the totals stored in `table`."""
    if not table.is_new(before=batch.id):
        stored_df = table.lookup(
            batch.cache(increments_df).select(table.keys), before=batch.id
        )
        increments_df = increments_df.unionByName(stored_df, allowMissingColumns=True)
    sums = (
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in table.keys
    )
    return increments_df.groupBy(table.keys).agg(*sums)


class LineCounter:
    """Maintains a running count for each distinct `line`."""

    def __init__(self, job: Job):
        self._totals = job.keyed_state(
            "line_totals", "line string, total bigint", ["line"]
        )

    def advance(self, batch: Batch, emit_every: int) -> DataFrame:
        """Return `line, total` for each multiple of `emit_every` a count reaches in the batch."""
        counts_df = batch.rows.groupBy("line").agg(F.count("*").alias("added"))
        increments_df = counts_df.withColumn("total", F.col("added"))
        totals_df = batch.cache(
            add_to_stored_totals(batch, self._totals, increments_df)
        )
        batch.save(totals_df, self._totals)
        return explode_crossed_thresholds(totals_df, emit_every).select(
            "line", F.col("reached").alias("total")
        )


class LineHistory:
    """Stores a value for every occurrence of each `line` and recomputes the sum in every batch.

    Values are run-length encoded, which is lossless and keeps the state of a hot key small.
    """

    def __init__(self, job: Job, value: int = 1):
        schema = "line string, earlier_size bigint, value bigint, repeats bigint"
        self.runs = job.state("line_history", schema, lookup_key="line")
        self._value = value

    def advance(self, batch: Batch, emit_every: int) -> DataFrame:
        """Return `line, history_size, total` whenever a size reaches a multiple of `emit_every`."""
        new_df = batch.cache(
            batch.rows.groupBy("line").agg(F.count("*").alias("repeats"))
        )
        previous_df = (
            self.runs.lookup(new_df.select("line"), before=batch.id)
            .groupBy("line")
            .agg(
                F.sum("repeats").alias("earlier_size"),
                F.sum(F.col("value") * F.col("repeats")).alias("earlier_total"),
            )
        )
        runs_df = (
            new_df.join(previous_df, "line", "left")
            .fillna(0)
            .withColumn("value", F.lit(self._value))
        )
        batch.save(batch.cache(runs_df), self.runs)
        sizes_df = runs_df.withColumns(
            {
                "added": F.col("repeats"),
                "total": F.col("earlier_size") + F.col("repeats"),
            }
        )
        total = F.col("earlier_total") + F.col("value") * (
            F.col("reached") - F.col("earlier_size")
        )
        return explode_crossed_thresholds(sizes_df, emit_every).select(
            "line", F.col("reached").alias("history_size"), total.alias("total")
        )


class ExpiringLineCounter:
    """Counts each distinct `line` and evicts it after the `idle` timeout, in arrival time."""

    def __init__(self, job: Job, idle: timedelta):
        job.pin(idle=idle)
        self.live = job.state(
            "live_lines", "line string, arrived_at timestamp, weight bigint"
        )
        self._idle = idle

    def advance(self, batch: Batch) -> DataFrame:
        """Return the batch's rows with their `running_count`."""
        lines_df = batch.cache(batch.rows)
        combined_df = union_with_state(
            lines_df.withColumn("weight", F.lit(1)), self.live.read(before=batch.id)
        )
        counts_df = batch.cache(count_since_idle(combined_df, "line", self._idle))
        latest_count = F.max_by("running_count", F.struct("arrived_at", "seq"))
        latest_df = counts_df.groupBy("line").agg(
            F.max("arrived_at").alias("arrived_at"), latest_count.alias("weight")
        )
        is_idle = is_before(
            "arrived_at",
            max_timestamp_micros(combined_df, "arrived_at") - to_micros(self._idle),
        )
        batch.save(latest_df.filter(~is_idle), self.live, replace=True)
        return counts_df.filter("is_new")
