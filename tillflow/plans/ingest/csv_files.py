"""Read, validate and load headerless CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.csv_lines import parse_csv
from tillflow.operators.messages import encode
from tillflow.records import PURCHASE, USER, RecordLayout
from tillflow.sinks.base import Sink, new_write_id
from tillflow.sinks.console import ConsoleSink
from tillflow.sinks.rejects import (
    filter_accepted,
    reject_sink,
    route_rejects,
    write_with_rejects,
)
from tillflow.sources.tables import SCHEMAS, read_table
from tillflow.sources.text import read_lines_by_file, read_numbered_lines

REJECTED_LINE_SCHEMA = f"{SCHEMAS['user_csv']}, reason string"


def scan_csv(
    spark: SparkSession,
    input_path: str,
    layout: RecordLayout,
    rejects_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse CSV files into typed records. Quarantine malformed lines, or fail if `strict`."""
    rejects = reject_sink(spark, rejects_path, REJECTED_LINE_SCHEMA, strict)
    records = parse_csv(read_lines_by_file(spark, input_path), layout)
    return route_rejects(records, rejects, new_write_id()).select(*layout.fields)


def publish_csv(
    spark: SparkSession,
    input_path: str,
    layout: RecordLayout,
    topic: Sink,
    rejects: Sink,
    write_id: str,
) -> DataFrame:
    """Publish the lines that parse and encode successfully, in order, and return them.

    Each line is parsed once, while it is materialized for line numbering.
    """

    def validate_lines(lines: DataFrame) -> DataFrame:
        validated = encode(parse_csv(lines, layout), layout).drop(*layout.fields)
        return validated.withColumn(
            "line", F.when(F.isnotnull("reason"), F.col("line"))
        )

    validated = read_numbered_lines(spark, input_path, validate_lines)
    write_with_rejects(validated, topic, rejects, write_id)
    return filter_accepted(validated)


def load_user_files(
    spark: SparkSession,
    input_path: str,
    topic: Sink,
    rejects_path: str | None = None,
    strict: bool = False,
) -> None:
    """Load user CSV files into a topic, and print the loaded users."""
    rejects = reject_sink(spark, rejects_path, REJECTED_LINE_SCHEMA, strict)
    write_id = new_write_id()
    users = publish_csv(spark, input_path, USER, topic, rejects, write_id)
    fields = F.replace("message", F.lit(","), F.lit(", ")).alias("fields")
    ConsoleSink("fields").write(users.select(fields), write_id)


def load_purchase_files(
    spark: SparkSession,
    input_path: str,
    topic: Sink,
    rejects_path: str | None = None,
    strict: bool = False,
) -> None:
    """Load purchase CSV files into a topic, keeping each buyer's purchases in file order."""
    rejects = reject_sink(spark, rejects_path, REJECTED_LINE_SCHEMA, strict)
    publish_csv(spark, input_path, PURCHASE, topic, rejects, new_write_id())


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pending file's loadable lines, and its invalid lines by rejection reason."""

    def classify_lines(source: str, layout: RecordLayout) -> DataFrame:
        validated = encode(
            parse_csv(read_table(spark, data_dir, source), layout), layout
        )
        outcome = F.coalesce("reason", F.lit("loadable")).alias("outcome")
        return validated.select(
            F.lit(source).alias("source"), "file_name", outcome, "seq"
        )

    return (
        classify_lines("user_csv", USER)
        .unionByName(classify_lines("purchase_csv", PURCHASE))
        .groupBy("source", "file_name", "outcome")
        .agg(F.count("*").alias("line_count"), F.min("seq").alias("first_seq"))
    )
