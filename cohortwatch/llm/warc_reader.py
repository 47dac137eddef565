"""Read WARC archives in parallel byte ranges, verifying every record boundary.

A task that starts mid-file can't distinguish a real record from one embedded in a payload. Each
task therefore first emits all candidate records in its range, with the offset at which each one's
successor must start. The real records are those on the successor chain from the start of the file.
Pointer jumping resolves that chain: locally within each range, then across ranges with a number of
joins logarithmic in the largest file's range count. Only offsets are shuffled, never payloads.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm.frames import BATCH_BYTES, ddl_to_arrow_schema, materialise
from cohortwatch.llm.shared_files import locate
from cohortwatch.llm.warc_format import ArchiveRange, Record

RANGE_BYTES = 8 << 20

_TASK_BYTES = 128 << 20
_CANDIDATE_SCHEMA = (
    "path string, offset bigint, successor bigint, landing bigint, size bigint"
)
_RECORD_SCHEMA = """
    path string, offset bigint, headers map<string, string>, http_headers map<string, string>,
    payload binary, error string
"""


def resolve_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first non-candidate offset on each candidate's chain. ``offsets`` must be sorted."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[indices] == successors, indices, np.arange(len(offsets))
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return successors[pointers]


def _find_candidates(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each range's candidate records. ``landing`` is null if the chain breaks in the range."""
    for split in chain.from_iterable(batch.to_pylist() for batch in ranges):
        filesystem, file_path = locate(split["path"])
        with filesystem.open_input_file(file_path) as file:
            candidates = list(
                ArchiveRange(file, split["offset"], split["end"]).candidates()
            )
        if candidates:
            offsets, successors = np.array(candidates, np.int64).T
            exit_offsets = resolve_exit_offsets(offsets, successors)
            yield pa.record_batch(
                {
                    "path": [split["path"]] * len(candidates),
                    "offset": offsets,
                    "successor": successors,
                    "landing": pa.array(exit_offsets, mask=exit_offsets < split["end"]),
                    "size": [split["size"]] * len(candidates),
                }
            )


def _find_range_start_offsets(
    files: DataFrame, candidates: DataFrame, max_ranges: int
) -> DataFrame:
    """Return the offset at which the chain from the start of each file enters each range."""
    join_keys = ["path", "offset"]
    exits = candidates.filter(F.col("landing") < F.col("size")).select(
        "path", "size", "landing"
    )
    entries = (
        files.select("path", "size", F.lit(0).cast("bigint").alias("offset"))
        .union(exits.distinct())
        .join(
            candidates.select(*join_keys, F.col("landing").alias("jump")),
            join_keys,
            "left",
        )
        .withColumn("reached", F.col("offset") == 0)
    )
    # After n iterations, the chain's first 2**n entries are reached and each jump spans 2**n entries.
    for _ in range((max_ranges - 1).bit_length()):
        entries = materialise(entries, "warc-chain")
        targets = (
            entries.filter("reached")
            .select("path", "jump", "reached")
            .toDF(*join_keys, "newly")
        )
        next_jumps = entries.select(*join_keys, "jump").toDF("path", "jump", "onward")
        entries = (
            entries.join(targets, join_keys, "left")
            .join(next_jumps, ["path", "jump"], "left")
            .select(
                *join_keys,
                "size",
                F.col("onward").alias("jump"),
                F.coalesce("newly", "reached").alias("reached"),
            )
        )
    return entries.filter("reached").select(*join_keys, "size")


def _read_range_records(path: str, offset: int, end: int) -> Iterator[tuple[dict, int]]:
    """Yield (row, size in bytes) for each record from a verified offset to the end of its range."""
    filesystem, file_path = locate(path)
    with filesystem.open_input_file(file_path) as file:
        archive = ArchiveRange(file, offset, end)
        while offset < end and (record := archive.record_at(offset)):
            data, successor = record
            yield {"path": path, "offset": offset, **vars(Record.decode(data))}, len(
                data
            )
            offset = successor
    if offset < end:
        yield {
            "path": path,
            "offset": offset,
            "error": "no whole record starts here",
        }, 0


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Recursively read a folder's ``.warc`` and ``.warc.gz`` files, returning one row per record.

    The columns are ``path``, ``offset``, ``headers`` and ``http_headers`` (keyed by lower-case
    name), ``payload`` and ``error``. A truncated or corrupt file produces one error row with the
    offset of the failure; later records can't be verified and are skipped. A file compressed as a
    whole, rather than per record, is reported the same way. Empty files and folders produce no rows.
    """
    reader = spark.read.format("binaryFile").options(pathGlobFilter="*.{warc,warc.gz}")
    all_files = reader.load(folder, recursiveFileLookup=True)
    files = all_files.select("path", F.col("length").alias("size")).filter(
        F.col("size") > 0
    )
    total_size, max_size = files.agg(F.sum("size"), F.max("size")).first()
    num_tasks = max(
        math.ceil((total_size or 0) / _TASK_BYTES),
        spark.sparkContext.defaultParallelism,
    )

    def build_ranges(offsets_df: DataFrame) -> DataFrame:
        range_end = F.col("offset") - F.col("offset") % range_bytes + range_bytes
        return offsets_df.withColumn("end", F.least(range_end, "size")).repartition(
            num_tasks
        )

    start_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ranges = build_ranges(files.withColumn("offset", F.explode(start_offsets)))
    candidates = materialise(
        ranges.mapInArrow(_find_candidates, _CANDIDATE_SCHEMA), "warc-candidates"
    )
    entries = _find_range_start_offsets(
        files, candidates, math.ceil((max_size or 1) / range_bytes)
    )
    schema = ddl_to_arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row, size in _read_range_records(
                entry["path"], entry["offset"], entry["end"]
            ):
                rows.append(row)
                if (buffered_bytes := buffered_bytes + size) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return build_ranges(entries).mapInArrow(read_partition, _RECORD_SCHEMA)
