"""Parse legacy audit logs, whose records are JSON-like but leave the product unquoted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import integer
from tillflow.functions.times import iso_or_repaired_time
from tillflow.operators.columns import with_columns_evaluated_once

# Matches a record at the end of a log line, capturing its timestamp, uid and product.
AUDIT_RECORD_PATTERN = (
    r'(?s)"logTimestamp": "([^"]*)", .*?"uid": (-?[0-9]+), "product": (.*), \}\z'
)


def parse_audit_lines(lines: DataFrame) -> DataFrame:
    """Parse `logged_at`, `uid` and `product` from each line, adding a `reason` if it is invalid."""
    # Capture all three groups in one regex pass. Lines contain no newline, so it's a safe delimiter.
    groups = F.col("_groups")
    captures = F.split(
        F.regexp_replace("line", AUDIT_RECORD_PATTERN, "\n$1\n$2\n$3"), "\n"
    )
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, _groups=captures),
        logged_at=iso_or_repaired_time(F.get(groups, 1)),
        uid=integer(F.get(groups, 2)),
        product=F.get(groups, 3),
    )
    reason = (
        F.when(F.isnull("product"), "no_record")
        .when(F.isnull("uid"), "bad_integer")
        .when(F.isnull("logged_at"), "bad_time")
    )
    return parsed_df.withColumn("reason", reason).drop("_groups")
