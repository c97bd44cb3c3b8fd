"""Helpers for building small inputs and comparing results."""

import math
import os
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.skew import MIN_SLICE_ROWS_SETTING
from tillflow.sources.tables import SCHEMAS

START = datetime(2024, 1, 8, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def wait_until(condition: Callable[[], object]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def arrow_schema(table: str) -> pa.Schema:
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])


def append_rows(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append rows to a table as a new Parquet file. Missing columns are filled with nulls."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), path)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all text part files under a directory, without using Spark."""
    paths = (path for path in output_dir.rglob("part-*") if path.suffix != ".parquet")
    texts = (path.read_bytes().decode("utf-8-sig") for path in paths)
    return sorted(line for text in texts for line in text.split("\n")[:-1])


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def force_skew_handling(spark: SparkSession):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    return setting(spark, MIN_SLICE_ROWS_SETTING, "3")


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(table)
        return conn.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to UTC and normalize nullability, which differs between engines."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return _ARROW_TYPES["timestamp"]
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls first and float columns as the last sort keys."""
    table = _normalize_table(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table.schema[i].type == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _rows_close(left: Sequence, right: Sequence) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def assert_results_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and rounding error in float sums."""
    table = _normalize_table(actual.toArrow())
    assert (
        table.schema == _normalize_table(expected).schema
    ), f"{table.schema} is not {expected.schema}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(table), collect_sorted_rows(expected)
    ):
        assert _rows_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert table.num_rows == expected.num_rows
