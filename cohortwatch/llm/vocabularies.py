"""Resolve tokenizer file paths and broadcast the files to executors."""

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from cohortwatch.errors import CohortWatchError
from cohortwatch.sources.storage import read_bytes

MAX_VOCABULARY_BYTES = 128 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise CohortWatchError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder.rstrip('/')}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a size-limited tokenizer file's bytes so that executors don't need a local copy."""
    return spark.sparkContext.broadcast(read_bytes(spark, path, MAX_VOCABULARY_BYTES))
