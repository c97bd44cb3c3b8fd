"""Convert raw documents to token shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All
but the last preserve the columns of `docs`. See each operator's docstring for how it handles null,
empty and duplicate rows; every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.expressions import split_on_whitespace
from tillflow.llm.mixing import mix_sources
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.quality_rules import apply_quality_rules
from tillflow.llm.queries import SHARDS_PATH_SETTING, store_token_ids
from tillflow.llm.tables import read_table
from tillflow.session import get_session


def _nest_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Nest each row in a `row` struct so that columns added by an operator cannot overwrite it."""
    return docs.select(*columns, F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all with null or empty text."""
    return apply_quality_rules(_nest_rows(docs, "text")).filter("kept").select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows, exact and near duplicates, keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Upsampled documents keep their ids."""
    word_count = F.size(split_on_whitespace(F.col("text")))
    return mix_sources(_nest_rows(docs, "doc_id", "source", "text"), word_count).select(
        "row.*"
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row as token ids, and return its `doc_id`, `start`, `n_tokens` and `ids_crc32`.

    Shards go to the new directory in `spark.tillflow.tokenShards`, or a work directory if unset.
    """
    return store_token_ids(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result so it survives executor loss."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the shards and their index"
    )
    args = parser.parse_args()
    spark = get_session("corpus pipeline")
    spark.conf.set(SHARDS_PATH_SETTING, args.output)
    run(spark, args.data).write.parquet(f"{args.output}/index")


if __name__ == "__main__":
    main()
