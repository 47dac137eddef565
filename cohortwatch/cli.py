"""Command-line interface for the jobs. Inputs are Parquet tables unless stated otherwise."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cohortwatch import schemas
from cohortwatch.errors import CohortWatchError
from cohortwatch.jobs import gpa_validation, ingest
from cohortwatch.jobs.case_management import CaseStore
from cohortwatch.jobs.course_analysis import analyse_course
from cohortwatch.jobs.course_training import screen_new_pupils, train_course
from cohortwatch.jobs.gpa_training import train_gpa
from cohortwatch.jobs.institution_training import train_per_institution
from cohortwatch.jobs.upload_screening import screen_class_lists, screen_students
from cohortwatch.jobs.workbook_training import train_from_workbooks
from cohortwatch.learning.presets import SEARCH_PRESETS
from cohortwatch.plans import get_query_catalogue
from cohortwatch.session import build_session
from cohortwatch.sources.outputs import Run, new_run
from cohortwatch.sources.tables import read_file_folder, read_input
from cohortwatch.streaming import cases as case_streams
from cohortwatch.streaming.monitors import DailyRiskMonitor, UploadQualityMonitor
from cohortwatch.streaming.runtime import read_stream, await_termination
from cohortwatch.streaming.scoring import UploadScorer

# Maps each input kind to its file extension and ingestion job.
_INGEST_JOBS = {
    "course": ("csv", ingest.ingest_course_files),
    "upload": ("csv", ingest.ingest_upload_files),
    "cases": ("csv", ingest.merge_case_files),
    "workbook": ("xlsx", ingest.extract_workbooks),
}

_OPTIONS = {
    "files": {"help": "folder of received files", "required": True},
    "kind": {"choices": _INGEST_JOBS, "required": True},
    "records": {"help": "table with one row per pupil or student", "required": True},
    "key": {
        "help": "columns that tell records apart",
        "nargs": "+",
        "default": schemas.RECORD_KEY,
    },
    "uploads": {"help": "table with one row per class list", "required": True},
    "rows": {"help": "table of the class lists' rows", "required": True},
    "assessments": {"help": "log of scored students", "required": True},
    "decisions": {"help": "log of advisers' decisions", "required": True},
    "followups": {"help": "log of progress checks", "required": True},
    "models": {"help": "output location of a training job", "required": True},
    "explain": {
        "help": "output location of train-course, to list the models' top features"
    },
    "cases": {"help": "location of the case tables, to add flagged students to"},
    "seed-cases": {"help": "table of cases to start a new watchlist from"},
    "preset": {
        "help": "size of the model search",
        "choices": SEARCH_PRESETS,
        "default": "fast",
    },
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "name": {"help": "one of the names that README.md lists", "required": True},
    "data": {"help": "folder that holds the service's tables", "required": True},
    "output": {"help": "location for the results", "required": True},
}

_Handler = Callable[[SparkSession, Namespace], Run | None]
_COMMANDS: dict[str, tuple[_Handler, tuple[str, ...]]] = {}


def _command(name: str, *options: str) -> Callable[[_Handler], _Handler]:
    def register(handler: _Handler) -> _Handler:
        _COMMANDS[name] = (handler, (*options, "output"))
        return handler

    return register


@_command("ingest", "kind", "files")
def _run_ingest(spark: SparkSession, args: Namespace) -> Run:
    """Ingest a folder of raw files into tables."""
    extension, job = _INGEST_JOBS[args.kind]
    return job(read_file_folder(spark, args.files, extension), args.output)


@_command("train-course", "records", "key")
def _train_course(spark: SparkSession, args: Namespace) -> Run:
    """Compare, refit and save the course failure and final grade models."""
    return train_course(read_input(spark, args.records), args.output, args.key)


@_command("analyse-course", "records", "explain")
def _analyse_course(spark: SparkSession, args: Namespace) -> Run:
    """Compute descriptive statistics for the final grades in course records."""
    return analyse_course(read_input(spark, args.records), args.output, args.explain)


@_command("screen-pupils", "records", "models")
def _screen_pupils(spark: SparkSession, args: Namespace) -> Run:
    """Screen pupils with saved course models."""
    return screen_new_pupils(read_input(spark, args.records), args.models, args.output)


@_command("train-gpa", "records", "key", "preset")
def _train_gpa(spark: SparkSession, args: Namespace) -> Run:
    """Tune, refit and save the low-performance and final CGPA models."""
    records_df = read_input(spark, args.records)
    return train_gpa(records_df, args.output, SEARCH_PRESETS[args.preset], args.key)


@_command("train-gpa-workbooks", "files", "preset")
def _train_gpa_workbooks(spark: SparkSession, args: Namespace) -> Run:
    """Run train-gpa on a folder of XLSX workbooks and save the models to OUTPUT/models."""
    files_df = read_file_folder(spark, args.files, "xlsx")
    return train_from_workbooks(files_df, args.output, SEARCH_PRESETS[args.preset])


@_command("train-institutions", "records", "key")
def _train_institutions(spark: SparkSession, args: Namespace) -> Run:
    """Fit a low-performance model for each institution."""
    return train_per_institution(read_input(spark, args.records), args.output, args.key)


@_command("validate-gpa", "records", "key", "preset")
def _validate_gpa(spark: SparkSession, args: Namespace) -> Run:
    """Tune every GPA model family and evaluate it on a holdout set."""
    records_df = read_input(spark, args.records)
    preset = SEARCH_PRESETS[args.preset]
    return gpa_validation.validate_on_holdout(records_df, args.output, preset, args.key)


@_command("validate-institutions", "records", "key")
def _validate_institutions(spark: SparkSession, args: Namespace) -> Run:
    """Evaluate GPA models on each institution after training them on other institutions."""
    records_df = read_input(spark, args.records)
    return gpa_validation.validate_across_institutions(
        records_df, args.output, args.key
    )


@_command("backtest", "records", "key")
def _backtest(spark: SparkSession, args: Namespace) -> Run:
    """Backtest by study year to show how early low performance could have been flagged."""
    return gpa_validation.backtest_by_year(
        read_input(spark, args.records), args.output, args.key
    )


@_command("screen-students", "records", "models", "cases")
def _screen_students(spark: SparkSession, args: Namespace) -> Run:
    """Screen one or more typed student records with saved GPA models."""
    return screen_students(
        read_input(spark, args.records), args.models, args.output, args.cases
    )


@_command("screen-uploads", "uploads", "rows", "models", "cases")
def _screen_uploads(spark: SparkSession, args: Namespace) -> Run:
    """Validate uploaded class lists and screen them with saved GPA models."""
    uploads_df = read_input(spark, args.uploads)
    rows_df = read_input(spark, args.rows)
    return screen_class_lists(uploads_df, rows_df, args.models, args.output, args.cases)


@_command("screen-files", "files", "models", "cases")
def _screen_files(spark: SparkSession, args: Namespace) -> Run:
    """Run screen-uploads on a folder of CSV class lists."""
    files_df = read_file_folder(spark, args.files, "csv")
    uploads_df, rows_df = ingest.to_screening_inputs(
        ingest.ingest_upload_files(files_df, f"{args.output}/files")
    )
    return screen_class_lists(uploads_df, rows_df, args.models, args.output, args.cases)


@_command("case-cycle", "assessments", "decisions", "followups", "seed-cases")
def _run_case_cycle(spark: SparkSession, args: Namespace) -> Run:
    """Update the case tables at OUTPUT and save each student's case status."""
    store = _open_case_store(spark, args)
    log_dfs = (
        read_input(spark, path)
        for path in (args.assessments, args.decisions, args.followups)
    )
    with new_run(spark, f"{args.output}/status") as run:
        run.write_table("status", store.run_cycle(*log_dfs))
    return run


@_command("follow-assessments", "assessments", "seed-cases", "every")
def _stream_assessments(spark: SparkSession, args: Namespace) -> None:
    """Stream assessments into the watchlist and the daily risk counts."""
    assessments_df = read_stream(spark, args.assessments, schemas.ASSESSMENTS_SCHEMA)
    await_termination(
        case_streams.maintain_watchlist(
            assessments_df, _open_case_store(spark, args), args.every
        ),
        DailyRiskMonitor(spark, f"{args.output}/daily_risk").follow(
            assessments_df, args.every
        ),
    )


@_command("follow-advisers", "decisions", "followups", "every")
def _stream_adviser_updates(spark: SparkSession, args: Namespace) -> None:
    """Stream decisions and follow-ups into the case tables at OUTPUT."""
    store = CaseStore(spark, args.output)
    decisions_df = read_stream(spark, args.decisions, schemas.ADVISER_DECISIONS_SCHEMA)
    followups_df = read_stream(spark, args.followups, schemas.FOLLOWUPS_SCHEMA)
    await_termination(
        case_streams.maintain_interventions(decisions_df, store, args.every),
        case_streams.maintain_followup_log(followups_df, store, args.every),
    )


@_command("follow-uploads", "rows", "models", "every")
def _stream_uploads(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of upload rows and track data quality counts."""
    rows_df = read_stream(spark, args.rows, schemas.UPLOAD_ROWS_SCHEMA)
    await_termination(
        UploadScorer(spark, f"{args.output}/scores").follow(
            rows_df, args.models, args.every
        ),
        UploadQualityMonitor(spark, f"{args.output}/quality").follow(
            rows_df, args.every
        ),
    )


@_command("query", "name", "data")
def _run_query(spark: SparkSession, args: Namespace) -> Run:
    """Run a named query and save its result as a table."""
    queries = get_query_catalogue()
    if args.name not in queries:
        raise CohortWatchError(
            f"no query {args.name}; choose from {', '.join(sorted(queries))}"
        )
    with new_run(spark, args.output) as run:
        run.write_table(args.name, queries[args.name](spark, args.data))
    return run


def _open_case_store(spark: SparkSession, args: Namespace) -> CaseStore:
    store = CaseStore(spark, args.output)
    if args.seed_cases:
        store.seed_watchlist(read_input(spark, args.seed_cases))
    return store


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its output location and return the exit code."""
    args = _build_parser().parse_args(argv)
    args.output = args.output.rstrip("/")
    try:
        run = args.handler(build_session(), args)
    except CohortWatchError as error:
        print(f"cohortwatch: {error}", file=sys.stderr)
        return 1
    print(run.folder if run else args.output)
    return 0
