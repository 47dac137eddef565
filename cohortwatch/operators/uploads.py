"""Validation and ID assignment for uploaded class lists, whose cells are still raw strings.

``uploads_df`` has one row per file, including its ``header_names``. ``rows`` holds the files'
data rows, with ``row_id`` defining their order and nulls for columns missing from a file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.gpa import cell_error_code
from cohortwatch.functions.text import (
    UNKNOWN_NAME,
    missing_column_names,
    column_named,
    parse_decimal,
    format_sequential_id,
)
from cohortwatch.operators.joins import skew_lookup_join
from cohortwatch.operators.reshaping import union_all
from cohortwatch.operators.windows import group_min, row_number, with_windows
from cohortwatch.schemas import GPA_COLUMNS, REQUIRED_UPLOAD_FIELDS, has_column

UPLOAD_ID_PREFIX = "UPLOAD-"
PREVIEW_ROWS = 15
ACCEPTED_VERDICTS = ("CLEAN", "WARNING")


def content_digest(rows: DataFrame) -> Column:
    """Return a SHA-256 hash of the source columns, to compare rows without shuffling their text."""
    source_cols = (
        column_named(name)
        for name in rows.columns
        if name not in ("row_id", "upload_id")
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*source_cols)), 256))


def preview_uploads(rows: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows of each upload, with their 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so large uploads do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy("upload_id").orderBy("row_id"))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def find_invalid_cells(rows: DataFrame) -> DataFrame:
    """Return one row per GPA cell that is non-numeric or out of range."""
    cell_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            parse_decimal(F.col(name)).alias("parsed_value"),
        )
        for name in GPA_COLUMNS
    ]
    parsed_df = rows.select("row_id", "upload_id", F.inline(F.array(*cell_structs)))
    validated_df = parsed_df.withColumn(
        "problem", cell_error_code(F.col("raw_value"), F.col("parsed_value"))
    )
    return validated_df.filter(F.col("problem").isNotNull())


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return duplicates of earlier rows in an upload, with ``first_row_id`` and ``copy_no``."""
    numbered_df = with_windows(
        rows.select("row_id", "upload_id", content_digest(rows).alias("content")),
        by=["upload_id", "content"],
        order=["row_id"],
        first_row_id=group_min("row_id"),
        occurrence=row_number(),
    )
    return numbered_df.filter(F.col("occurrence") > 1).select(
        "row_id",
        "upload_id",
        "first_row_id",
        (F.col("occurrence") - 1).alias("copy_no"),
    )


def with_gpa_errors(rows: DataFrame) -> DataFrame:
    """Add ``_problems``: a struct with the error code, if any, of each GPA cell."""
    parsed_gpas = {f"_{name}": parse_decimal(F.col(name)) for name in GPA_COLUMNS}
    error_codes = (
        cell_error_code(F.col(name), F.col(f"_{name}")).alias(name)
        for name in GPA_COLUMNS
    )
    return (
        rows.withColumns(parsed_gpas)
        .withColumn("_problems", F.struct(*error_codes))
        .drop(*parsed_gpas)
    )


def with_rejection_reason(rows: DataFrame) -> DataFrame:
    """Add ``reason``, listing invalid GPA cells (e.g. 'gpa_100 NOT_NUMERIC'); empty if none."""
    error_messages = (
        F.concat(F.lit(f"{name} "), F.col("_problems")[name]) for name in GPA_COLUMNS
    )
    return (
        with_gpa_errors(rows)
        .withColumn("reason", F.concat_ws(", ", *error_messages))
        .drop("_problems")
    )


def build_cell_checks(
    required_cols: Sequence[str] = REQUIRED_UPLOAD_FIELDS,
) -> dict[str, dict[str, Column]]:
    """Return failure conditions over ``with_gpa_errors`` output, keyed by check and column."""
    error_codes = F.col("_problems")
    return {
        "missing_values": {name: F.col(name).isNull() for name in required_cols},
        "out_of_range": {
            name: error_codes[name] == "OUT_OF_RANGE" for name in GPA_COLUMNS
        },
        "not_numeric": {
            name: error_codes[name] == "NOT_NUMERIC" for name in GPA_COLUMNS
        },
    }


def validate_uploads(
    uploads_df: DataFrame,
    rows: DataFrame,
    required_cols: Sequence[str] = REQUIRED_UPLOAD_FIELDS,
) -> DataFrame:
    """Report missing values, duplicates, invalid GPAs and a ``verdict`` for each listed upload.

    MISSING_COLUMNS, OUT_OF_RANGE and NOT_NUMERIC reject an upload. Duplicates and missing values
    give a WARNING; otherwise it is CLEAN. Only columns present in the file are counted.
    """
    # Aggregate to one row per upload before joining to the headers.
    checks = build_cell_checks(required_cols)
    counts_df = (
        with_gpa_errors(rows)
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count_distinct(content_digest(rows))).alias(
                "duplicate_rows"
            ),
            *(
                F.count_if(condition).alias(f"{check_name}_{name}")
                for check_name, conditions in checks.items()
                for name, condition in conditions.items()
            ),
        )
    )

    def sum_failures(check_name: str) -> Column:
        failure_counts = (
            F.when(
                F.array_contains("header_names", name), F.col(f"{check_name}_{name}")
            ).otherwise(0)
            for name in checks[check_name]
        )
        return sum(failure_counts).alias(check_name)

    missing_columns = F.array_join(
        missing_column_names(required_cols, F.col("header_names")), ", "
    )
    report_df = (
        uploads_df.join(counts_df, "upload_id", "left")
        .fillna(0)
        .select(
            "upload_id",
            "row_count",
            missing_columns.alias("missing_columns"),
            "duplicate_rows",
            *map(sum_failures, checks),
        )
    )
    verdict = (
        F.when(F.col("missing_columns") != "", "MISSING_COLUMNS")
        .when(F.col("out_of_range") > 0, "OUT_OF_RANGE")
        .when(F.col("not_numeric") > 0, "NOT_NUMERIC")
        .when(F.col("duplicate_rows") + F.col("missing_values") > 0, "WARNING")
        .otherwise("CLEAN")
    )
    return report_df.withColumn("verdict", verdict)


def with_row_numbers(rows: DataFrame) -> DataFrame:
    """Add ``row_no``: the 1-based row number within each upload."""
    return with_windows(rows, ["upload_id"], ["row_id"], row_no=row_number())


def assign_identities(
    uploads_df: DataFrame, rows: DataFrame, prefix: str = UPLOAD_ID_PREFIX
) -> DataFrame:
    """Return the listed uploads' rows, filling in IDs and names where a file lacks those columns.

    ``id_is_generated`` flags generated IDs, which are unique only within their upload. They are
    derived from ``row_no``; if that column is absent, only rows that need an ID are numbered.
    """
    is_missing = {
        name: F.size(missing_column_names([name], F.col("header_names"))) > 0
        for name in ("student_id", "student_name")
    }
    header_flags_df = uploads_df.select(
        "upload_id",
        is_missing["student_id"].alias("id_is_generated"),
        is_missing["student_name"].alias("_lacks_name"),
    )
    joined_df = skew_lookup_join(
        rows, header_flags_df, ["upload_id"], ["row_id"], how="inner"
    )
    if not has_column(rows, "row_no"):
        missing_id_df = with_row_numbers(joined_df.filter("id_is_generated"))
        joined_df = union_all(
            [missing_id_df, joined_df.filter(~F.col("id_is_generated"))]
        )
    generated_id = F.when(
        F.col("id_is_generated"), format_sequential_id(prefix, F.col("row_no"))
    )
    default_name = F.when(F.col("_lacks_name"), UNKNOWN_NAME)
    return joined_df.withColumns(
        {
            "student_id": generated_id.otherwise(F.col("student_id")),
            "student_name": default_name.otherwise(F.col("student_name")),
        }
    ).drop("_lacks_name")


def parse_numbers(rows: DataFrame) -> DataFrame:
    """Parse the entry year and yearly GPAs from strings into numeric types."""
    entry_year = parse_decimal(F.col("entry_year")).try_cast("int")
    parsed_gpas = {name: parse_decimal(F.col(name)) for name in GPA_COLUMNS}
    return rows.withColumns({"entry_year": entry_year, **parsed_gpas})
