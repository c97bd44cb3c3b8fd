"""Views of the user feed, which has a new row each time an account is resent or updated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.ordered import KeyOrder, preceding_max, running_count


def get_latest_records(users: DataFrame) -> DataFrame:
    """Return the full row with the highest `seq` for each account. Supports streaming input."""
    record = F.struct(*users.drop("id").columns)
    return (
        users.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.max_by(record, "seq").alias("record"))
        .select("id", "record.*")
    )


def address_versions(users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history, with a `version` and validity period per change."""
    valid_users = users.filter(F.isnotnull("id"))
    address_changed = F.isnull("previous") | ~F.col("previous.address").eqNullSafe(
        F.col("address")
    )
    changes = (
        KeyOrder.measure(users, ["id"], ["arrived_at", "seq"])
        .scan(
            valid_users,
            {"previous": preceding_max(F.struct("arrived_at", "seq", "address"))},
            {"move_no": running_count(address_changed)},
        )
        .filter(address_changed)
    )
    # Each address change opens a new version and closes the previous one.
    opens_version = F.col("version") == F.col("move_no")
    return (
        changes.withColumn(
            "version", F.explode(F.array(F.col("move_no") - 1, "move_no"))
        )
        .filter(F.col("version") > 0)
        .groupBy("id", "version")
        .agg(
            F.max(F.when(opens_version, F.col("address"))).alias("address"),
            F.max(F.when(opens_version, F.col("arrived_at"))).alias("valid_from"),
            F.max(F.when(~opens_version, F.col("arrived_at"))).alias("valid_to"),
        )
    )
