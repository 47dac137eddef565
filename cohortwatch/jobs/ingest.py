"""Ingest raw input files and registry sheets into tables.

Invalid files are recorded in the ``rejected`` table with a reason and do not fail the job.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.errors import UntrainableDataError
from cohortwatch.execution import cached
from cohortwatch.functions.course import fail_label
from cohortwatch.functions.text import (
    UNASSIGNED_ID,
    UNKNOWN_NAME,
    missing_column_names,
    parse_integer,
    format_sequential_id,
)
from cohortwatch.operators.course import class_balance
from cohortwatch.operators.features import find_populated_features
from cohortwatch.operators.grouping import latest_per_key
from cohortwatch.operators.history import conform_sheets, require_gpa_feature
from cohortwatch.operators.reshaping import union_all
from cohortwatch.operators.windows import row_number, with_windows
from cohortwatch.schemas import (
    COURSE_FEATURES,
    FILE_RECORD_KEY,
    REGISTRY_FIELDS,
    UPLOAD_TEXT_COLUMNS,
)
from cohortwatch.sources import csv_files
from cohortwatch.sources.outputs import Run, new_run
from cohortwatch.sources.workbooks import (
    parse_workbooks,
    filter_readable_cells,
    find_unreadable_workbooks,
)

CASE_ID_PREFIX = "CASE-"

# Maps a course file's name suffix to its subject.
SUBJECT_BY_SUFFIX = {"-mat.csv": "math", "-por.csv": "portuguese"}

_COURSE_INTEGER_COLUMNS = (*COURSE_FEATURES.numeric, "g3")
_COURSE_FILE_COLUMNS = [
    name for name in (*COURSE_FEATURES.names, "g3") if name != "subject"
]


def _parse_course_files(files: DataFrame) -> DataFrame:
    """Parse course files, setting ``problem`` for an unknown subject or missing columns."""
    subject_matches = (
        F.when(F.col("file_path").endswith(suffix), subject)
        for suffix, subject in SUBJECT_BY_SUFFIX.items()
    )
    header = F.transform("header", lambda name: F.lower(name))
    parsed_df = csv_files.parse_csv_files(files, delimiter=";").withColumns(
        {
            "subject": F.coalesce(*subject_matches),
            "header": header,
            "missing_columns": missing_column_names(_COURSE_FILE_COLUMNS, header),
        }
    )
    validation_error = F.when(F.col("subject").isNull(), "UNKNOWN_SUBJECT").when(
        F.size("missing_columns") > 0, "MISSING_COLUMNS"
    )
    return parsed_df.withColumn("problem", F.coalesce("problem", validation_error))


def ingest_course_files(files: DataFrame, output_dir: str) -> Run:
    """Ingest semicolon-delimited course files into one typed table with a ``fail`` label.

    Writes the ``records`` and ``rejected`` tables, with the row count and pass rate as metadata.
    """
    parsed_df = _parse_course_files(files)
    with new_run(files.sparkSession, output_dir) as run, cached(parsed_df):
        raw_df = csv_files.extract_records(
            parsed_df, _COURSE_FILE_COLUMNS, keep=["subject"]
        )
        typed_df = raw_df.withColumns(
            {name: parse_integer(F.col(name)) for name in _COURSE_INTEGER_COLUMNS}
        )
        run.write_tables(
            records=typed_df.drop("extra_columns").withColumn(
                "fail", fail_label(F.col("g3"))
            ),
            rejected=csv_files.find_unreadable_files(
                parsed_df, keep=["missing_columns"]
            ),
        )
        run.write_metadata(class_balance(run.table("records")).first().asDict())
    return run


def ingest_upload_files(files: DataFrame, output_dir: str) -> Run:
    """Ingest uploaded class lists with arbitrary schemas into one table of string values.

    Writes the ``records`` (with unexpected columns in a map), ``headers`` and ``rejected`` tables.
    """
    parsed_df = csv_files.parse_csv_files(files)
    with new_run(files.sparkSession, output_dir) as run, cached(parsed_df):
        run.write_tables(
            records=csv_files.extract_records(parsed_df, UPLOAD_TEXT_COLUMNS),
            headers=parsed_df.filter(F.col("problem").isNull()).select(
                "file_id", "header"
            ),
            rejected=csv_files.find_unreadable_files(parsed_df),
        )
    return run


def to_screening_inputs(ingest_run: Run) -> tuple[DataFrame, DataFrame]:
    """Convert the output of ``ingest_upload_files`` to the uploads and rows used for screening."""
    rows_df = with_windows(
        ingest_run.table("records"), [], FILE_RECORD_KEY, row_id=row_number()
    )
    column_mapping = {"file_id": "upload_id", "header": "header_names"}
    uploads_df = ingest_run.table("headers").withColumnsRenamed(column_mapping)
    return uploads_df, rows_df.withColumnsRenamed(column_mapping).drop("record_no")


def parse_case_files(files: DataFrame) -> DataFrame:
    """Parse saved case files, falling back to Latin-1 for exports from older spreadsheet tools."""
    return csv_files.parse_csv_files(files, latin1_fallback=True)


def merge_case_files(
    files: DataFrame, output_dir: str, id_prefix: str = CASE_ID_PREFIX
) -> Run:
    """Merge saved case files into one watchlist, keeping each student's latest record in full.

    Writes the ``watchlist`` (with unexpected columns in a map) and ``rejected`` tables. The
    watchlist is also exported as CSV, with the union of the columns from all files.
    """
    student_id = F.when(
        F.array_contains("header", "student_id"),
        F.coalesce("student_id", F.lit(UNASSIGNED_ID)),
    ).otherwise(format_sequential_id(id_prefix, F.col("record_no")))
    student_name = F.when(
        F.array_contains("header", "student_name"), F.col("student_name")
    )
    identity_columns = {
        "student_id": student_id,
        "student_name": student_name.otherwise(UNKNOWN_NAME),
    }

    parsed_df = parse_case_files(files)
    with new_run(files.sparkSession, output_dir) as run, cached(parsed_df):
        readable_df = parsed_df.filter(F.col("problem").isNull())
        extra_column_names = F.explode(
            F.array_except("header", F.lit(list(UPLOAD_TEXT_COLUMNS)))
        )
        records_df = csv_files.extract_records(
            parsed_df, UPLOAD_TEXT_COLUMNS, keep=["header"]
        )
        identified_df = records_df.withColumns(identity_columns).drop("header")
        latest_df = latest_per_key(identified_df, ["student_id"], FILE_RECORD_KEY)
        run.write_tables(
            watchlist=latest_df, rejected=csv_files.find_unreadable_files(parsed_df)
        )
        run.write_csv(
            "watchlist", run.table("watchlist"), readable_df.select(extra_column_names)
        )
    return run


def extract_workbooks(files: DataFrame, output_dir: str) -> Run:
    """Parse XLSX workbooks and write the ``cells`` and ``rejected`` tables."""
    parsed_df = parse_workbooks(files)
    with new_run(files.sparkSession, output_dir) as run, cached(parsed_df):
        run.write_table("cells", filter_readable_cells(parsed_df))
        run.write_table("rejected", find_unreadable_workbooks(parsed_df, files))
    return run


def find_rejected_files(files_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Return file_id, file_path, reason and file_kind for files that ingestion would reject."""
    validators = {
        "course": lambda files: csv_files.find_unreadable_files(
            _parse_course_files(files)
        ),
        "upload": lambda files: csv_files.find_unreadable_files(
            csv_files.parse_csv_files(files)
        ),
        "cases": lambda files: csv_files.find_unreadable_files(parse_case_files(files)),
        "workbook": lambda files: find_unreadable_workbooks(
            parse_workbooks(files), files
        ),
    }
    return union_all(
        validators[kind](files).withColumn("file_kind", F.lit(kind))
        for kind, files in files_by_kind.items()
    )


def load_history(
    sheet_rows: DataFrame, sheet_key: Sequence[str], output_dir: str
) -> Run:
    """Conform registry sheets with varying headers into the ``history`` training table.

    Only rows with a final CGPA are kept. The metadata lists the ``features`` populated in any row,
    labelled or not. Raises an error if no sheet is usable or no yearly GPA has a value.
    """
    with cached(conform_sheets(sheet_rows, sheet_key)) as records_df:
        features = find_populated_features(records_df, REGISTRY_FIELDS)
        if not features and records_df.isEmpty():
            raise UntrainableDataError(
                "no sheet has both a final CGPA heading and data"
            )
        require_gpa_feature(features)
        with new_run(sheet_rows.sparkSession, output_dir) as run:
            run.write_table(
                "history", records_df.filter(F.col("final_cgpa").isNotNull())
            )
            run.write_metadata({"features": features})
    return run
