"""Stage Parquet files in shared storage so that tasks can read them directly.

Comparing many partitions of a table with many others in a join would shuffle a copy of each
partition for every pairing. Instead, Spark distributes only the pairings, and each task reads its
partitions from storage. Staged files are immutable, so a retried task reads the same rows.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from cohortwatch.session import new_scratch_path
from cohortwatch.sources.storage import qualify_path

_READ_BUFFER_BYTES = 1 << 20


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and path for use in a task."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@="))


def stage_partitioned(
    rows: DataFrame, label: str, *partition_columns: str
) -> tuple[DataFrame, str]:
    """Write ``rows`` as partitioned Parquet and return the staged DataFrame and its path."""
    spark = rows.sparkSession
    folder = qualify_path(spark, new_scratch_path(spark, label))
    rows.write.partitionBy(*partition_columns).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder), folder


def read_batches(
    folder: str, batch_size: int = 1 << 16, split_index: int = 0, num_splits: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield record batches from one of ``num_splits`` disjoint splits of a folder's Parquet files.

    Runs inside a task. A missing folder is treated as empty, because Spark doesn't create a
    partition directory for a value with no rows.
    """
    filesystem, root = locate(folder)
    file_infos = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    for path in sorted(file.path for file in file_infos if file.extension == "parquet")[
        split_index::num_splits
    ]:
        with pq.ParquetFile(
            path, filesystem=filesystem, buffer_size=_READ_BUFFER_BYTES
        ) as file:
            yield from file.iter_batches(batch_size, use_threads=False)
