"""Synthetic texts and small tables for the corpus tests."""

import random
import zlib
from collections.abc import Iterable
from importlib import resources
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.tables import SCHEMAS

_SYLLABLES = "ba de ki lo mu na pe ri so tu".split()
WORDS = ["the", "of", "and", *map("".join, product(_SYLLABLES, repeat=3))]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(WORDS))))

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "x" * 5_000,
    "a a a a a a a a a a a a",
    "ÉCOLE école İstanbul ΟΔΟΣ K straße é J̌",
    "no break line\x1cfile\x00nul\x85next　wide",
    "😀😀 漢字かな \U00011de0 ՘x",
    "line\nline\r\nline\n\n \nline",
    "it's  <|endoftext|>WE'LL<|startoftext|> <|endoftext| 3.14   \n\n x  ",
]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` random words with words unique to the seed and position."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema).repartition(2)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in column_names.split())
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in SCHEMAS:
            if Path(data_dir, f"{table}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        sql = (
            resources.files("tillflow.llm")
            .joinpath(f"{query_name}.sql")
            .read_text("utf-8")
        )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
