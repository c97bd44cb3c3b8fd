"""Console sink for inspecting rows."""

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.sinks.append import TextFolder
from tillflow.sinks.base import Sink

PREVIEW_ROWS_SETTING = "spark.tillflow.previewRows"

# Pipe writes up to this size are atomic, so concurrent tasks don't interleave partial lines.
_ATOMIC_BYTES = 4096


def _print_in_tasks(lines: DataFrame) -> None:
    # Defined as a closure so it can run on executors that don't have this library installed.
    def print_batches(batches: Iterator) -> Iterator:
        with open(os.dup(1), "wb", _ATOMIC_BYTES) as output:
            for batch in batches:
                output.writelines(f"{line}\n".encode() for line in batch[0].to_pylist())
        return iter(())

    lines.mapInArrow(print_batches, lines.schema).write.format("noop").mode(
        "append"
    ).save()


def _print_preview(lines: DataFrame, limit: int) -> None:
    preview_lines = [line for (line,) in lines.take(limit + 1)]
    if len(preview_lines) > limit:
        preview_lines[-1] = f"... and more; unset {PREVIEW_ROWS_SETTING} to see all"
    for line in preview_lines:
        print(line, flush=True)


class ConsoleSink:
    """Sink that prints the given columns of every row from the executors.

    Output goes to the terminal in local mode and to the executor logs on a cluster. If
    `PREVIEW_ROWS_SETTING` is set, the driver prints the first rows of each write instead.
    """

    def __init__(self, *columns: str):
        self.columns = columns

    def write(self, df: DataFrame, write_id: str) -> None:
        string_cols = (
            F.make_valid_utf8(F.col(name).cast("string")) for name in self.columns
        )
        line = F.concat_ws(
            ", ", *(F.coalesce(col, F.lit("null")) for col in string_cols)
        )
        lines = df.select(line.alias("line"))
        limit = df.sparkSession.conf.get(PREVIEW_ROWS_SETTING, None)
        if limit is None:
            _print_in_tasks(lines)
        else:
            _print_preview(lines, int(limit))


def text_or_console_sink(output_path: str | None, column: str) -> Sink:
    """Return a text file sink for `column`, or a console sink if there is no output path."""
    return TextFolder(output_path, column) if output_path else ConsoleSink(column)
