"""Incrementally updated Parquet tables: keyed tables, append-only logs and running totals.

A table consists of its latest snapshot plus the batches committed since. Write cost scales with
the batch size rather than the table size, until more than ``max_parts`` parts trigger compaction.
A missing table reads as empty, and new columns extend the schema.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators.grouping import latest_per_key
from cohortwatch.operators.reshaping import create_literal_df, union_all
from cohortwatch.sources.storage import Version, VersionedFolder
from cohortwatch.sources.tables import write_table

_SNAPSHOT, _BATCH = "snapshot", "batch"

# Internal columns: the highest version a row has overridden, and the number of the commit that
# appended a record to a log.
_OVERRULED, _ADDED_IN = "_overruled", "_added_in"

# Maximum number of ID ranges used to look up a batch's records.
_MAX_ID_RANGES = 32


class _StoredTable(ABC):
    def __init__(self, spark: SparkSession, root: str, schema: str, max_parts: int):
        self._spark = spark
        self._folder = VersionedFolder(spark, root)
        self._schema = schema
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._stored().drop(_OVERRULED, _ADDED_IN)

    def exists(self) -> bool:
        """Check whether the table has any commits."""
        return self._folder.count() > 0

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._save_snapshot(rows, {})

    def compact(self) -> None:
        """Merge all parts into one snapshot, so reads become a plain scan."""
        if len(parts := self._parts()) > 1:
            self._save_snapshot(self._stored(), parts[-1].note)

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions that a retention policy may delete."""
        return self._folder.versions()[: -len(self._parts())]

    @abstractmethod
    def _stored(self) -> DataFrame:
        """Return the current rows, including internal columns."""

    def _parts(self) -> list[Version]:
        parts = []
        for version in self._folder.newest_first():
            parts.append(version)
            if version.path.endswith(_SNAPSHOT):
                break
        return parts[::-1]

    def _empty(self) -> DataFrame:
        return create_literal_df(self._spark, [], self._schema)

    def _save_snapshot(self, rows: DataFrame, metadata: dict) -> None:
        staging_path = self._folder.draft(_SNAPSHOT)
        rows.write.parquet(staging_path)
        self._folder.commit(staging_path, metadata)

    def _add_batch(
        self, rows: DataFrame, get_metadata: Callable[[DataFrame], dict | None]
    ) -> None:
        """Write a batch and commit it with the result of ``get_metadata``, unless that is None."""
        staging_path = self._folder.draft(_BATCH)
        if (metadata := get_metadata(write_table(rows, staging_path))) is not None:
            self._folder.commit(staging_path, metadata)
        if len(self._parts()) > self._max_parts:
            self.compact()


class KeyedTable(_StoredTable):
    """A table with one row per key. An upsert replaces the entire existing row, even with nulls.

    If a ``version`` column is given, a row never replaces one with a higher version, so late
    and duplicate batches are safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        version: str | None = None,
        max_parts: int = 16,
    ):
        super().__init__(spark, root, f"{schema}, {_OVERRULED} bigint", max_parts)
        self._key = list(key)
        self._reached = (
            F.greatest(version, _OVERRULED) if version else F.col(_OVERRULED)
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert a batch, which must have unique keys. An empty batch is a no-op."""
        self._add_batch(rows, lambda written_df: None if written_df.isEmpty() else {})

    def overrule(self, rows: DataFrame) -> None:
        """Force an upsert in which each row overrides its key's stored version and all lower ones.

        Only a higher version can then replace the row, so a replayed batch cannot undo it.
        """
        stored_versions_df = self._stored().select(
            *self._key, self._reached.alias(_OVERRULED)
        )
        self.upsert(rows.join(stored_versions_df, self._key, "left"))

    def _stored(self) -> DataFrame:
        """Merge the parts on read, deduplicating only the keys that appear in later batches."""
        part_dfs = [self._spark.read.parquet(part.path) for part in self._parts()]
        if len(part_dfs) < 2:
            return union_all([self._empty(), *part_dfs])

        base_df, *batch_dfs = (
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(part_dfs)
        )
        updates_df = union_all([self._empty(), *batch_dfs])
        updated_keys_df = updates_df.select(*self._key)
        candidates_df = union_all(
            [updates_df, base_df.join(updated_keys_df, self._key, "left_semi")]
        )
        latest_df = latest_per_key(
            candidates_df, self._key, [self._reached, _OVERRULED, "_part"]
        )
        unchanged_df = base_df.join(updated_keys_df, self._key, "left_anti")
        return union_all([self._empty(), unchanged_df, latest_df]).drop("_part")


class AppendLog(_StoredTable):
    """An append-only log of unique, immutable records.

    Records are keyed by the integer ``id_column`` plus any ``identity`` columns. Each commit
    stores its batch's min and max ID, and compacted snapshots are sorted by ID, so lookups can
    skip data outside the requested ID ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        id_column: str,
        identity: Sequence[str] = (),
        max_parts: int = 1_000,
    ):
        super().__init__(spark, root, f"{schema}, {_ADDED_IN} int", max_parts)
        self._id = id_column
        self._identity = [id_column, *identity]

    def append(self, rows: DataFrame) -> None:
        """Append the records not already in the log. ``rows`` must have unique keys."""
        self.append_unseen(rows.join(self.near(rows), self._identity, "left_anti"))

    def append_unseen(self, rows: DataFrame) -> None:
        """Append records that the caller has already deduplicated against the log."""

        def get_id_bounds(written_df: DataFrame) -> dict | None:
            min_id, max_id = written_df.agg(F.min(self._id), F.max(self._id)).first()
            return None if min_id is None else {"lowest": min_id, "highest": max_id}

        self._add_batch(
            rows.withColumn(_ADDED_IN, F.lit(self.commits() + 1)), get_id_bounds
        )

    def near(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the records matching IDs in ``rows``, with only schema columns."""
        parts = self._parts()
        id_ranges = self._id_ranges(rows) if parts else []

        def should_scan(part: Version) -> bool:
            if part.path.endswith(_SNAPSHOT):
                return bool(id_ranges)
            return any(
                lo <= part.note["highest"] and part.note["lowest"] <= hi
                for lo, hi in id_ranges
            )

        in_range = F.lit(False)
        for min_id, max_id in id_ranges:
            in_range |= F.col(self._id).between(min_id, max_id)
        return (
            self._scan(list(filter(should_scan, parts)))
            .filter(in_range)
            .drop(_ADDED_IN)
        )

    def commits(self) -> int:
        """Return the number of commits in the log."""
        return self._folder.count()

    def added_after(self, commit_number: int) -> DataFrame:
        """Return the records appended after ``commit_number``, with only schema columns."""
        newer_parts = takewhile(
            lambda part: part.number > commit_number, reversed(self._parts())
        )
        return (
            self._scan(list(newer_parts))
            .filter(F.col(_ADDED_IN) > commit_number)
            .drop(_ADDED_IN)
        )

    def _stored(self) -> DataFrame:
        if not (paths := [part.path for part in self._parts()]):
            return self._empty()
        return union_all(
            [self._empty(), self._spark.read.parquet(*paths, mergeSchema=True)]
        )

    def _save_snapshot(self, rows: DataFrame, metadata: dict) -> None:
        super()._save_snapshot(rows.orderBy(*self._identity), {})

    def _scan(self, parts: list[Version]) -> DataFrame:
        if not parts:
            return self._empty()
        return self._spark.read.schema(self._schema).parquet(
            *(part.path for part in parts)
        )

    def _id_ranges(self, rows: DataFrame) -> list[tuple[int, int]]:
        """Bucket the IDs into tight ranges, so one late-arriving row doesn't widen the scan."""
        ids_df = rows.select(self._id)
        bound_exprs = (F.min(self._id), F.max(self._id))
        min_id, max_id = ids_df.agg(*bound_exprs).first()
        if min_id is None:
            return []
        bucket = F.shiftright(
            self._id, ((max_id - min_id) // (_MAX_ID_RANGES - 1)).bit_length()
        )
        return [
            tuple(row[1:]) for row in ids_df.groupBy(bucket).agg(*bound_exprs).collect()
        ]


class RunningTotals(_StoredTable):
    """Incremental per-key sums over a log, counting each record exactly once.

    The first schema column is the key and the rest are sums. Each batch holds the deltas from
    new records and is committed atomically with the log offset, so a crash can't desync the two.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, max_parts: int = 16
    ):
        super().__init__(spark, root, schema, max_parts)
        self._key, *self._measures = self._empty().columns

    def catch_up(
        self, log: AppendLog, compute_deltas: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Aggregate unprocessed records; ``compute_deltas`` maps each to its key and increments."""
        parts = self._parts()
        latest_commit = log.commits()
        last_processed_commit = parts[-1].note["through"] if parts else 0
        if latest_commit > last_processed_commit:
            deltas_df = self._summed(
                compute_deltas(log.added_after(last_processed_commit))
            )
            self._add_batch(deltas_df, lambda _: {"through": latest_commit})

    def _stored(self) -> DataFrame:
        if not (paths := [part.path for part in self._parts()]):
            return self._empty()
        stored_df = self._spark.read.schema(self._schema).parquet(*paths)
        return self._summed(stored_df) if len(paths) > 1 else stored_df

    def _summed(self, rows: DataFrame) -> DataFrame:
        sum_exprs = (
            F.zeroifnull(F.sum(F.col(name).cast("bigint"))).alias(name)
            for name in self._measures
        )
        return rows.groupBy(self._key).agg(*sum_exprs)
