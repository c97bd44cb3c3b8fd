"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

# None of these settings affects job results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column makes building a batch's plans much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An order service batch generates more classes than the default 100-entry cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(app_name: str) -> SparkSession:
    """Return the active session, or create one using the `spark-submit` resource settings."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            SparkSession.builder.appName(app_name)
            .config(map=SESSION_SETTINGS)
            .getOrCreate()
        )
        # Local tasks print via JVM stderr, so redirect it. Loggers keep the original stream.
        spark._jvm.System.setErr(spark._jvm.System.out)
    return spark
