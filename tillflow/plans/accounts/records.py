"""Current-state and history tables for account details."""

from pyspark.sql import DataFrame, SparkSession

from tillflow import storage
from tillflow.operators.users import address_versions, get_latest_records
from tillflow.records import USER
from tillflow.sources.tables import read_table, stream_table
from tillflow.streaming.job import Job, make_write_step


def current_users(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Upsert each account's latest record into a table. Older rows never overwrite newer ones."""
    job = job or Job.one_off(spark)
    table = job.keyed_table("users", f"{USER.schema}, seq bigint", ["id"])
    users = stream_table(spark, data_dir, "users", job.max_bytes).drop("arrived_at")
    job.run_aggregation(get_latest_records(users), make_write_step(table), "update")
    return table.read()


def user_address_history(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of each account's address versions and their validity periods."""
    versions = address_versions(read_table(spark, data_dir, "users"))
    return storage.materialize(versions, "address-versions", output_path)
