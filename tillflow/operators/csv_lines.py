"""Parse headerless CSV with one record per line.

Spark's CSV reader tolerates malformed quoting, skips blank lines and reads empty fields as null.
Loaders must reject exactly the malformed lines and report a reason, so lines are split here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import matches_fully
from tillflow.functions.times import iso_or_epoch_time
from tillflow.operators.columns import with_columns_evaluated_once
from tillflow.operators.messages import type_error_reason, parse_typed_fields
from tillflow.records import RecordLayout

# A field is either fully quoted with inner quotes doubled, or has no comma and no opening quote.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Return a line's unquoted fields, or null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches_fully(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"),
        F.transform(fields, _unquote),
    )


def parse_csv(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each `line` into typed columns, adding a `reason` if it is malformed.

    Timestamps may be in ISO format or Unix epoch seconds.
    """
    fields = F.col("_fields")
    reason = (
        F.when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != len(layout.fields), "field_count")
        .otherwise(type_error_reason(layout))
    )
    split_df = with_columns_evaluated_once(lines, _fields=split_fields(F.col("line")))
    parsed_df = with_columns_evaluated_once(
        split_df, **parse_typed_fields(layout, fields, iso_or_epoch_time)
    )
    return parsed_df.withColumn("reason", reason).drop("_fields")
