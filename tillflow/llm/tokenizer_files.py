"""Helpers for tokenizer files in the JSON format of the `tokenizers` library."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

# The Python and `tokenizers` regex engines may use different Unicode versions. Both classify
# characters below this code point identically, and normalisation leaves them unchanged.
LATIN_END = "ɐ"


def _build_byte_to_unicode() -> str:
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return "".join(
        chr(256 + remapped.index(b) if b in remapped else b) for b in range(256)
    )


# Maps each byte to its character in a byte-level vocabulary. Visible characters map to themselves.
BYTE_TO_UNICODE = _build_byte_to_unicode()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in `directory`, falling back to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition (a few megabytes), as executors may not have the file."""
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))
