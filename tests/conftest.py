import uuid
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests import awkward
from tests.support import timestamp_at, append_rows, wait_until
from tillflow.session import SESSION_SETTINGS
from tillflow.sinks.console import ConsoleSink
from tillflow.streaming.job import Job


@pytest.fixture(scope="session")
def task_output(tmp_path_factory) -> Path:
    """Return the path of the file that captures Spark task output."""
    return tmp_path_factory.mktemp("printed") / "tasks.txt"


@pytest.fixture(scope="session")
def spark(tmp_path_factory, task_output) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setErr(session._jvm.java.io.PrintStream(str(task_output)))
    return session


@pytest.fixture
def printed_by(spark, task_output, capsys):
    """Provide a function that runs an action and returns its (driver, task) output lines."""

    def capture_output(action) -> tuple[list[str], list[str]]:
        offset = task_output.stat().st_size
        sentinel = uuid.uuid4().hex
        action()
        sentinel_df = spark.range(1, numPartitions=1).withColumn(
            "mark", F.lit(sentinel)
        )
        ConsoleSink("mark").write(sentinel_df, "end")
        wait_until(lambda: sentinel.encode() in task_output.read_bytes())
        task_text = task_output.read_bytes()[offset:].decode().partition(sentinel)[0]
        return capsys.readouterr().out.splitlines(), task_text.split("\n")[:-1]

    return capture_output


@pytest.fixture
def feed(tmp_path):
    """Provide a function that appends numbered rows to a table and returns the data directory."""
    seq_numbers = iter(range(1_000))

    def append_to_table(table: str, *rows: dict) -> str:
        numbered_rows = (
            {"seq": next(seq_numbers), "arrived_at": timestamp_at(0), **row}
            for row in rows
        )
        append_rows(tmp_path, table, numbered_rows)
        return str(tmp_path)

    return append_to_table


@pytest.fixture
def job(spark, tmp_path) -> Job:
    return Job(spark, str(tmp_path / "job"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.generate_tables().items():
        append_rows(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture
def database(spark, tmp_path):
    """Connect to a Derby database embedded in Spark's JVM and seeded with an averages table."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        statement = connection.createStatement()
        statement.executeUpdate(
            "CREATE TABLE averages (uid BIGINT PRIMARY KEY, average DOUBLE)"
        )
        statement.executeUpdate("INSERT INTO averages VALUES (1, NULL), (2, 2.0)")
        yield connection
