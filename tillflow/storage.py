"""Utilities for storage shared by all executors, accessed through the Hadoop FileSystem API."""

import atexit
import posixpath
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

_MAX_FILE_AGE = "36500d"
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def file_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time.

    By default, Spark silently skips files over a week older than the newest it has seen, which
    can affect files that are moved in or restored from a backup. With `max_bytes`, files beyond
    the limit are deferred to a later batch, though each batch includes at least one file.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


def escape_glob_path(spark: SparkSession, path: str) -> str:
    """Escape glob characters in `path` if it exists, since Spark readers treat paths as globs."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path) if exists(spark, path) else path


def stream_path(spark: SparkSession, path: str) -> str:
    """Convert `path` for a file stream source, which accepts folders and globs but not files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return escape_glob_path(spark, path)
    folder, name = posixpath.split(escape_glob_path(spark, path))
    return posixpath.join(folder, "{" + name.replace(",", r"\,") + "}")


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Write `path` atomically, or do nothing if it already exists.

    `write` is called with a hidden staging path in the same folder, which is then renamed. Like
    Spark's streaming checkpoints, this requires a file system with atomic renames.
    """
    fs, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        return
    staging_path = posixpath.join(
        posixpath.dirname(path), f"_pending-{uuid.uuid4().hex}"
    )
    write(staging_path)
    if not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], target_path):
        raise OSError(f"Could not rename {staging_path} to {path}")


class TrackedFolders:
    """Writes and tracks folders, so that cleanup only deletes those this instance created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: set[str] = set()

    def write(self, path: str, write: Callable[[str], None]) -> None:
        if not exists(self._spark, path):
            write_once(self._spark, path, write)
            self._written.add(path)

    def discard_all_but(self, retained_paths: set[str]) -> None:
        for path in self._written - retained_paths:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
        self._written &= retained_paths


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, unless it already exists."""

    def write(staging_path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    write_once(spark, path, write)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder below `spark.checkpoint.dir`; only local sessions may leave that unset."""
    return posixpath.join(_get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(
    rows: DataFrame,
    label: str,
    path: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back, so the data survives executor loss.

    `path` defaults to a new work folder prefixed with `label`.
    """
    spark = rows.sparkSession
    path = path or new_work_folder(spark, label)
    output_df = rows.hint("rebalance", partition_by) if partition_by else rows
    output_df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def materialize_in_buckets(
    rows: DataFrame, label: str, key: str, buckets: int
) -> DataFrame:
    """Write `rows` to a bucketed table in a work folder, so joins on `key` don't shuffle them.

    Spark stores bucketing metadata only in its catalog, so the table is registered temporarily
    and dropped once it has been loaded.
    """
    spark = rows.sparkSession
    name = f"tillflow_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, key).saveAsTable(
        name, "parquet", path=new_work_folder(spark, label)
    )
    try:
        return spark.table(name).select(rows.columns)
    finally:
        spark.sql(f"DROP TABLE {name}")


class IterationCheckpoint:
    """Checkpoints each iteration to a work folder and deletes the previous checkpoint."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._folders = TrackedFolders(spark)

    def advance(self, rows: DataFrame) -> DataFrame:
        path = new_work_folder(self._spark, self._label)
        self._folders.write(path, rows.write.parquet)
        self._folders.discard_all_but({path})
        return self._spark.read.schema(rows.schema).parquet(path)
