"""State store for small values, such as a watermark, that persist across micro-batches."""

import json
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from tillflow import storage


class JsonStateStore:
    """Stores a JSON value once per batch in a versioned file. Reads don't trigger a Spark job."""

    def __init__(self, spark: SparkSession, path: str, initial: Any = None):
        self._spark = spark
        self._path = path
        self._initial = initial
        self._files = storage.TrackedFolders(spark)

    def get(self, before: str | None = None) -> Any:
        """Return the latest value, ignoring any saved under the write ID `before`."""
        names = [name for name in self._names() if name.partition("-")[2] != before]
        return self._read(names[-1]) if names else self._initial

    def set(self, write_id: str, compute_value: Callable[[], Any]) -> Any:
        """Save and return the result of `compute_value`. A replay returns the saved value."""
        names = self._names()
        version, _, last_write_id = (
            names[-1].partition("-") if names else ("0", "", None)
        )
        if last_write_id == write_id:
            return self._read(names[-1])
        text = json.dumps(compute_value())
        name = f"{int(version) + 1:010d}-{write_id}"
        self._files.write(
            self._file(name), partial(storage.write_note, self._spark, text=text)
        )
        self._files.discard_all_but(set(map(self._file, [*names[-1:], name])))
        return json.loads(text)

    def _names(self) -> list[str]:
        return storage.list_visible_names(self._spark, self._path)

    def _file(self, name: str) -> str:
        return f"{self._path}/{name}"

    def _read(self, name: str) -> Any:
        return json.loads(storage.read_text_file(self._spark, self._file(name)))
