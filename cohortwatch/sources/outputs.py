"""Read and write the outputs of a job run: tables, CSV exports and JSON metadata."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortwatch.execution import map_concurrently
from cohortwatch.sources import csv_export
from cohortwatch.sources.storage import VersionedFolder, read_text, write_text
from cohortwatch.sources.tables import read_table, table_path, write_table

METADATA_FILE = "run.json"


@dataclass(frozen=True)
class Run:
    """A run's output directory, with tables at ``NAME.parquet`` and exports at ``NAME.csv``."""

    spark: SparkSession
    folder: str
    _written: dict[str, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        self._written[name] = write_table(rows, table_path(self.folder, name))
        return self._written[name]

    def write_tables(self, **tables: DataFrame) -> None:
        """Write multiple tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )

    def table(self, name: str) -> DataFrame:
        """Read a table written by this run."""
        if name in self._written:
            return self._written[name]
        return read_table(self.spark, self.folder, name)

    def write_csv(
        self,
        name: str,
        rows: DataFrame,
        extra_headers: DataFrame | None = None,
        compressed: bool = False,
    ) -> None:
        """Write a directory of UTF-8 CSV files, each with a header, gzipped if ``compressed``."""
        csv_export.write_csv(
            rows, f"{self.folder}/{name}.csv", extra_headers, compressed
        )

    def csv(self, name: str, schema: StructType) -> DataFrame:
        """Read the schema's columns from a CSV export."""
        return csv_export.read_csv(self.spark, f"{self.folder}/{name}.csv", schema)

    def write_metadata(self, metadata: Mapping[str, object]) -> None:
        """Write the run metadata as a single UTF-8 JSON document."""
        text = json.dumps(metadata, indent=2, ensure_ascii=False, allow_nan=False)
        write_text(self.spark, f"{self.folder}/{METADATA_FILE}", text)

    def metadata(self) -> dict:
        """Read the run metadata as a dict."""
        return json.loads(read_text(self.spark, f"{self.folder}/{METADATA_FILE}"))

    def metadata_row(self, schema: str) -> DataFrame:
        """Read the metadata fields declared in ``schema`` as a single-row DataFrame."""
        reader = self.spark.read.schema(schema)
        return reader.json(
            f"{self.folder}/{METADATA_FILE}", multiLine=True, mode="FAILFAST"
        )


@contextmanager
def new_run(spark: SparkSession, output_dir: str) -> Iterator[Run]:
    """Start a run that supersedes the previous one if the block exits without an error."""
    with VersionedFolder(spark, output_dir).new_version() as run_dir:
        yield Run(spark, run_dir)


def get_latest_run(spark: SparkSession, output_dir: str) -> Run:
    """Return the latest committed run in ``output_dir``."""
    return Run(spark, VersionedFolder(spark, output_dir).latest())
