"""Spreadsheet-compatible CSV exports that round-trip without data loss."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwatch.functions.text import column_named
from cohortwatch.operators.reshaping import create_literal_df, union_all
from cohortwatch.schemas import EXTRA_COLUMNS, require_columns
from cohortwatch.sources.storage import change_extension

# UTF-8 with a header. Quotes are escaped by doubling; whitespace and line breaks are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the number of records per file.
_MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(
    rows: DataFrame,
    path: str,
    extra_headers: DataFrame | None = None,
    compressed: bool = False,
) -> None:
    """Write rows to a new directory of CSV files. Nulls and empty strings become empty cells.

    An ``extra_columns`` map is expanded to one column per key, or per name in ``extra_headers``
    if given, with no limit on the column count. ``compressed`` files end in ``.csv.gz``.
    """
    if dict(rows.dtypes).get(EXTRA_COLUMNS) == "map<string,string>":
        keys_df = rows.select(F.explode(F.map_keys(EXTRA_COLUMNS)))
        _write_dynamic_columns(
            rows, path, keys_df if extra_headers is None else extra_headers, compressed
        )
    else:
        _create_writer(rows, compressed).options(**_CSV_OPTIONS).csv(
            path, quoteAll=True
        )


def _create_writer(rows: DataFrame, compressed: bool) -> DataFrameWriter:
    codec = "gzip" if compressed else "none"
    return rows.write.options(
        maxRecordsPerFile=_MAX_RECORDS_PER_FILE, compression=codec
    )


def _format_csv_line(cells: Column) -> Column:
    escaped = F.transform(cells, lambda cell: F.replace(cell, F.lit('"'), F.lit('""')))
    return F.concat(
        F.lit('"'), F.array_join(escaped, '","', null_replacement=""), F.lit('"')
    )


def _disambiguate_headers(extra_headers: DataFrame, fixed_cols: list[str]) -> Column:
    """Return the extra headers as a sorted array of (name, label) structs.

    Readers may be case-insensitive, so each label is padded with underscores until it is unique.
    """
    reserved_df = create_literal_df(
        extra_headers.sparkSession,
        [(name,) for name in ["", *fixed_cols]],
        "name string",
    )
    extra_names_df = (
        extra_headers.toDF("name").distinct().withColumn("extra", F.lit(True))
    )
    base_name = F.lower(F.rtrim("name", F.lit("_")))
    collision_window = Window.partitionBy(base_name).orderBy(
        "extra", F.length("name"), "name"
    )
    label_length = F.col("place") + F.max(F.length("name") - F.col("place")).over(
        collision_window
    )
    return (
        union_all([reserved_df, extra_names_df])
        .withColumn("place", F.row_number().over(collision_window))
        .withColumn("label", F.rpad("name", label_length, "_"))
        .filter("extra")
        .agg(F.sort_array(F.collect_list(F.struct("name", "label"))))
        .scalar()
    )


def _write_dynamic_columns(
    rows: DataFrame, path: str, extra_headers: DataFrame, compressed: bool
) -> None:
    """Write CSV lines built from arrays, so the query plan does not grow with the header count."""
    fixed_cols = [name for name in rows.columns if name != EXTRA_COLUMNS]
    cells = F.concat(
        F.array(*(column_named(name).cast("string") for name in fixed_cols)),
        F.transform("_extra.name", lambda name: F.try_element_at(EXTRA_COLUMNS, name)),
    )
    # The low 33 bits are the row index in the partition; a new file starts at each record limit.
    is_file_start = F.monotonically_increasing_id() % 2**33 % _MAX_RECORDS_PER_FILE == 0
    header = F.when(
        F.col("_begins_file"),
        _format_csv_line(F.concat(F.lit(fixed_cols), "_extra.label")),
    )
    flagged_df = rows.withColumns(
        {
            "_extra": _disambiguate_headers(extra_headers, fixed_cols),
            "_begins_file": is_file_start,
        }
    )
    lines_df = flagged_df.select(F.concat_ws("\n", header, _format_csv_line(cells)))
    _create_writer(lines_df, compressed).text(path, lineSep="\n")
    suffix = ".gz" if compressed else ""
    change_extension(rows.sparkSession, path, f".txt{suffix}", f".csv{suffix}")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns from a CSV export, matching by name rather than position."""
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return require_columns(raw_df, schema.names).select(
        *(
            column_named(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
