"""Queries over ``source_files``, which stores the raw bytes of every received file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.jobs import ingest
from cohortwatch.operators.reshaping import union_all
from cohortwatch.schemas import UPLOAD_TEXT_COLUMNS
from cohortwatch.session import new_scratch_path
from cohortwatch.sources import csv_files
from cohortwatch.sources.tables import read_source_files


def course_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all valid course files and return their records with subject and fail label."""
    files_df = read_source_files(spark, data_dir, "course")
    run = ingest.ingest_course_files(
        files_df, output_dir or new_scratch_path(spark, "course-files")
    )
    output_cols = (
        "school",
        "sex",
        "age",
        "mjob",
        "studytime",
        "absences",
        "g1",
        "g2",
        "g3",
    )
    return run.table("records").select(
        "file_id", "record_no", "subject", *output_cols, "fail"
    )


def upload_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all uploaded files; each unreadable file produces one row with record_no 0."""
    files_df = read_source_files(spark, data_dir, "upload")
    run = ingest.ingest_upload_files(
        files_df, output_dir or new_scratch_path(spark, "upload-files")
    )
    records_df = run.table("records").withColumn("readable", F.lit(True))
    rejected_df = run.table("rejected").withColumns(
        {"record_no": F.lit(0), "readable": F.lit(False)}
    )
    combined_df = union_all([records_df, rejected_df])
    return combined_df.select("file_id", "record_no", "readable", *UPLOAD_TEXT_COLUMNS)


def case_files_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved case files into records, decoding each as UTF-8 with a Latin-1 fallback."""
    parsed_df = ingest.parse_case_files(read_source_files(spark, data_dir, "cases"))
    columns = ["student_id", "student_name", "programme", "remark"]
    return csv_files.extract_records(parsed_df, columns, keep=["encoding"]).drop(
        "extra_columns"
    )


def case_files_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge saved case files into one watchlist, keeping the last record for each student."""
    files_df = read_source_files(spark, data_dir, "cases")
    run = ingest.merge_case_files(
        files_df, output_dir or new_scratch_path(spark, "case-files")
    )
    student_id_col, *value_cols = UPLOAD_TEXT_COLUMNS
    return run.table("watchlist").select(student_id_col, "file_id", *value_cols)


def workbook_cells_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all non-empty cells from readable workbooks as text or numeric values."""
    files_df = read_source_files(spark, data_dir, "workbook")
    run = ingest.extract_workbooks(
        files_df, output_dir or new_scratch_path(spark, "workbook-cells")
    )
    return run.table("cells")


def rejected_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rejected source file with its rejection reason, so it can be resubmitted."""
    file_kinds = ("course", "upload", "cases", "workbook")
    return ingest.find_rejected_files(
        {kind: read_source_files(spark, data_dir, kind) for kind in file_kinds}
    )
