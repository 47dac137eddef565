"""Read and write the service's Parquet tables, stored in one directory as ``NAME.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.execution import ensure_parallelism
from cohortwatch.functions.text import column_named
from cohortwatch.operators.reshaping import create_literal_df, union_all
from cohortwatch.schemas import WATCHLIST_SCHEMA
from cohortwatch.sources.storage import exists

_FILES_PER_PART = 200_000


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read an external Parquet table. NaN becomes null, as Spark sorts it above every number."""
    df = spark.read.parquet(path)
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.nanvl(column_named(name), F.lit(None)) for name in float_cols}
    )


def read_assessments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated assessments, selecting ``assessment_id`` and the given columns.

    Redelivered rows appear in the log as exact duplicates, so deduplicating on just the selected
    columns is sufficient.
    """
    return (
        read_table(spark, data_dir, "assessments")
        .select("assessment_id", *columns)
        .distinct()
    )


def read_live_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``live_cases``, or return an empty DataFrame if no case has been opened yet."""
    if exists(spark, table_path(data_dir, "live_cases")):
        return read_table(spark, data_dir, "live_cases")
    return create_literal_df(spark, [], WATCHLIST_SCHEMA)


def read_source_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read file_id, file_path and file_bytes for source files of the given kind."""
    files_df = read_table(spark, data_dir, "source_files").filter(
        F.col("file_kind") == kind
    )
    return ensure_parallelism(files_df.select("file_id", "file_path", "file_bytes"))


def read_file_folder(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read files recursively into the ``read_source_files`` schema, assigning IDs in path order.

    Extension matching is case-insensitive, and zero-byte files are included. Spark lists the
    files on the driver, so IDs are assigned there. They are broadcast-joined to the scan in
    bounded chunks, so file contents are never shuffled.
    """
    pattern = "*." + "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    reader = spark.read.format("binaryFile").options(pathGlobFilter=pattern)
    files_df = reader.load(folder, recursiveFileLookup=True)
    # Normalize local URIs: the listing returns file:///a, while the scan returns file:/a.
    uris = sorted(uri.replace(":///", ":/", 1) for uri in files_df.inputFiles())
    uri_col = F.col("_metadata.file_path")

    def read_chunk(start: int) -> DataFrame:
        chunk_uris = uris[start : start + _FILES_PER_PART]
        id_rows = [
            (file_id, unquote(uri), uri)
            for file_id, uri in enumerate(chunk_uris, start + 1)
        ]
        file_ids_df = create_literal_df(
            spark, id_rows, "file_id bigint, file_path string, uri string"
        )
        chunk_df = files_df.filter(
            uri_col.between(min(chunk_uris, default=""), max(chunk_uris, default=""))
        )
        contents_df = chunk_df.select(
            uri_col.alias("uri"), F.col("content").alias("file_bytes")
        )
        empty_files_df = file_ids_df.join(contents_df, "uri", "left_anti").withColumn(
            "file_bytes", F.lit(b"")
        )
        return (
            F.broadcast(file_ids_df)
            .join(contents_df, "uri")
            .union(empty_files_df)
            .drop("uri")
        )

    return union_all(map(read_chunk, range(0, max(len(uris), 1), _FILES_PER_PART)))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory and read them back, truncating their lineage."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
