"""Audit log sink that writes one JSON object per transport order."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.functions.times import iso_text, utc_date
from tillflow.sinks.append import batch_folder

# Audit record fields, in output order. Names are converted to camelCase in the JSON files.
FIELDS = {
    "log_timestamp": "timestamp",
    "environment": "string",
    "application_name": "string",
    "domain_key": "string",
    "transaction_id": "string",
    "country": "string",
    "company": "int",
    "branch": "string",
    "year": "int",
    "month": "int",
    "day": "int",
    "uid": "bigint",
    "product": "string",
}


@dataclass(frozen=True)
class Deployment:
    """Static metadata added to every record. Defaults are demo placeholders, spaces included."""

    environment: str = " demo "
    application_name: str = " demo "
    domain_key: str = " demo domain key"
    transaction_id: str = " demo transaction id"
    country: str = " id "
    company: int = 2
    branch: str = " demo"


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


class AuditLog:
    """Sink that writes orders as JSON Lines, partitioning each write by UTC date."""

    def __init__(
        self, spark: SparkSession, path: str, deployment: Deployment | None = None
    ):
        self.path = path
        self._spark = spark
        self._deployment = deployment or Deployment()

    def write(self, df: DataFrame, write_id: str) -> None:
        date = utc_date(F.col("created_at"))
        field_exprs = {
            "log_timestamp": iso_text(F.col("created_at")),
            **{name: F.lit(value) for name, value in asdict(self._deployment).items()},
            "year": F.year(date),
            "month": F.month(date),
            "day": F.day(date),
            "uid": F.col("uid"),
            "product": F.col("product"),
        }
        records = df.select(
            date.alias("date"),
            *(field_exprs[name].alias(_camel_case(name)) for name in FIELDS),
        )
        writer = records.write.partitionBy("date").option("ignoreNullFields", False)
        storage.write_once(self._spark, batch_folder(self.path, write_id), writer.json)

    def read(self) -> DataFrame:
        schema = ", ".join(f"{_camel_case(name)} string" for name in FIELDS)
        records = self._spark.read.json(self.path, schema, recursiveFileLookup=True)
        return records.select(
            *(
                F.col(_camel_case(name)).cast(dtype).alias(name)
                for name, dtype in FIELDS.items()
            )
        )
