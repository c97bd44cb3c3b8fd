"""Per-key window aggregates that stay parallel under data skew.

`Window.partitionBy(key).orderBy(...)` sorts all rows of a key in one task. Here a hot key is
range-partitioned into slices, the window is evaluated per slice, and the result is combined with
the partial aggregates of the key's other slices. These are one row per slice, so the input is
shuffled only once. Keys that fit in a task are not split, and without hot keys the plan is a
standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tillflow.operators.skew import MAX_SLICES, array_literal, key_hash, sample_slices

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of `value` from a key's first row to the frame end `through`."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    through: int


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def running_sum(value: Column) -> WindowAggregate:
    return WindowAggregate(F.sum, _add, value, Window.currentRow)


def running_count(condition: Column | None = None) -> WindowAggregate:
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def running_min(value: Column) -> WindowAggregate:
    return WindowAggregate(F.min, F.least, value, Window.currentRow)


def running_max(value: Column) -> WindowAggregate:
    return WindowAggregate(F.max, F.greatest, value, Window.currentRow)


def preceding_sum(value: Column) -> WindowAggregate:
    """Sum the values before the current row; null for a key's first row."""
    return WindowAggregate(F.sum, _add, value, -1)


def preceding_max(value: Column) -> WindowAggregate:
    """Take the maximum value before the current row; null for a key's first row."""
    return WindowAggregate(F.max, F.greatest, value, -1)


def overall_sum(value: Column) -> WindowAggregate:
    return WindowAggregate(F.sum, _add, value, Window.unboundedFollowing)


def overall_min(value: Column) -> WindowAggregate:
    return WindowAggregate(F.min, F.least, value, Window.unboundedFollowing)


def overall_max(value: Column) -> WindowAggregate:
    return WindowAggregate(F.max, F.greatest, value, Window.unboundedFollowing)


def _sort_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a composite sort key: a bigint array of the key hash and the `order_by` columns."""

    def to_bigint(name: str) -> Column:
        is_timestamp = df.schema[name].dataType == TimestampType()
        return F.unix_micros(name) if is_timestamp else F.col(name).cast("bigint")

    return F.array(key_hash(keys), *map(to_bigint, order_by))


@dataclass(frozen=True)
class KeyOrder:
    """Partition keys and sort order for a window, with the range boundaries that split hot keys.

    Without `keys`, all rows form one sequence. The `order` columns must be non-null integers,
    booleans or timestamps that together uniquely identify a row within its key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[Sequence[int]] = ()

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "KeyOrder":
        """Estimate slice boundaries from a sample. They are also valid for any subset of `df`."""
        sample_result = sample_slices(df.select(*keys, *order_by))
        if sample_result is None:
            return cls(keys, order_by)
        sample, samples_per_slice = sample_result
        position = F.col("position")
        rank = F.row_number().over(Window.partitionBy(position[0]).orderBy(position))
        boundaries = (
            sample.select(_sort_position(df, keys, order_by).alias("position"))
            .withColumn("rank", rank)
            .filter(F.col("rank") % samples_per_slice == 0)
            .take(MAX_SLICES)
        )
        return cls(keys, order_by, sorted(boundary.position for boundary in boundaries))

    def scan(self, df: DataFrame, *passes: dict[str, WindowAggregate]) -> DataFrame:
        """Add a column per named window aggregate. A pass may use columns from earlier passes."""
        if not self.cuts:
            for aggs in passes:
                df = self._fold_within(df, self.keys, aggs)
            return df
        df = df.withColumn(_SLICE, F.when(self._is_hot(), self._slice(df)).otherwise(0))
        for aggs in passes:
            df = self._fold_across_slices(df, aggs)
        return df.drop(_SLICE)

    def _is_hot(self) -> Column:
        return key_hash(self.keys).isin(sorted({boundary[0] for boundary in self.cuts}))

    def _slice(self, df: DataFrame) -> Column:
        """Binary-search for a row's slice index: the number of boundaries at or before it."""
        boundaries = array_literal(self.cuts, "array<array<bigint>>")
        steps = F.lit(
            [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        )

        def binary_search(position: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                can_advance = F.try_element_at(boundaries, index + step) <= position
                return F.when(can_advance, index + step).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        # Bind the position to a lambda variable so it is evaluated once, not at every step.
        return F.transform(
            F.array(_sort_position(df, self.keys, self.order)), binary_search
        )[0]

    def _fold_within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        aggs: dict[str, WindowAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    window.rowsBetween(Window.unboundedPreceding, agg.through)
                )
                for name, agg in aggs.items()
            }
        )

    def _fold_across_slices(
        self, df: DataFrame, aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        partition_cols = [*self.keys, _SLICE]
        join_condition = [
            F.col(name).eqNullSafe(F.col("_others")[name]) for name in partition_cols
        ]
        return (
            self._fold_within(df, partition_cols, aggs)
            .join(F.broadcast(self._other_slices(df, aggs)), join_condition, "left")
            .withColumns(
                {
                    name: agg.combine(F.col("_others")[name], F.col(name))
                    for name, agg in aggs.items()
                }
            )
            .drop("_others")
        )

    def _other_slices(
        self, df: DataFrame, aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Aggregate the other slices for each slice of a hot key; at most two rows per boundary."""
        partial_aggs = (
            df.filter(self._is_hot())
            .groupBy(*self.keys, _SLICE)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        key_window = Window.partitionBy(*self.keys)
        preceding = key_window.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        following = key_window.orderBy(F.desc(_SLICE)).rowsBetween(
            Window.unboundedPreceding, -1
        )

        def merge_partials(name: str, agg: WindowAggregate) -> Column:
            agg_expr = agg.aggregate(F.col(name))
            if agg.through == Window.unboundedFollowing:
                return agg.combine(
                    agg_expr.over(preceding), agg_expr.over(following)
                ).alias(name)
            return agg_expr.over(preceding).alias(name)

        merged_aggs = (merge_partials(name, agg) for name, agg in aggs.items())
        return partial_aggs.select(
            F.struct(*self.keys, _SLICE, *merged_aggs).alias("_others")
        )


def scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: WindowAggregate
) -> DataFrame:
    """Detect hot keys in `df` and add a column per named window aggregate."""
    return KeyOrder.measure(df, keys, order_by).scan(df, aggs)
