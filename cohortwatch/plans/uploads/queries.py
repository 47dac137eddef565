"""Queries over ``uploads`` and ``upload_rows``."""

from pyspark.sql import DataFrame, SparkSession
from cohortwatch.jobs.upload_screening import screen_class_lists
from cohortwatch.operators import drift, uploads
from cohortwatch.schemas import PREDICTED_CGPA, PROBABILITY, REQUIRED_UPLOAD_FIELDS
from cohortwatch.session import new_scratch_path
from cohortwatch.sources.tables import read_table


def _read_upload_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "uploads"), read_table(
        spark, data_dir, "upload_rows"
    )


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 rows of each upload."""
    return uploads.preview_uploads(read_table(spark, data_dir, "upload_rows")).select(
        "upload_id",
        "position",
        "row_id",
        "student_id",
        "student_name",
        *REQUIRED_UPLOAD_FIELDS
    )


def upload_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing values, invalid GPAs and screening eligibility per upload."""
    return uploads.validate_uploads(*_read_upload_tables(spark, data_dir))


def upload_invalid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid GPA cells that block an upload, so the uploader can correct them."""
    return uploads.find_invalid_cells(
        read_table(spark, data_dir, "upload_rows")
    ).select(
        "row_id", "column_name", "upload_id", "raw_value", "parsed_value", "problem"
    )


def upload_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded rows that duplicate an earlier row in the same file."""
    return uploads.duplicate_rows(read_table(spark, data_dir, "upload_rows"))


def upload_assign_ids(
    spark: SparkSession, data_dir: str, prefix: str = uploads.UPLOAD_ID_PREFIX
) -> DataFrame:
    """Assign sequential IDs and default names to rows whose file lacks those columns."""
    uploads_df, upload_rows_df = _read_upload_tables(spark, data_dir)
    with_ids_df = uploads.assign_identities(
        uploads_df, uploads.with_row_numbers(upload_rows_df), prefix
    )
    return with_ids_df.select(
        "row_id", "upload_id", "row_no", "student_id", "student_name"
    )


def upload_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each upload's programme and GPA drift relative to the training data."""
    training_df = read_table(spark, data_dir, "graduates").dropna(subset="final_cgpa")
    return drift.compute_upload_drift(
        read_table(spark, data_dir, "upload_rows"), training_df
    )
