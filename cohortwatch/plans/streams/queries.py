"""Streaming queries over log tables. Reusing an ``output_dir`` resumes from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch import schemas
from cohortwatch.jobs.case_management import CaseStore
from cohortwatch.schemas import PREDICTED_CGPA, PROBABILITY
from cohortwatch.session import new_scratch_path
from cohortwatch.sources.storage import VersionedFolder
from cohortwatch.sources.tables import read_live_cases, read_table, table_path
from cohortwatch.streaming import cases
from cohortwatch.streaming.monitors import DailyRiskMonitor, UploadQualityMonitor
from cohortwatch.streaming.runtime import read_stream, await_termination
from cohortwatch.streaming.scoring import UploadScorer

_SCHEMAS = {
    "assessments": schemas.ASSESSMENTS_SCHEMA,
    "adviser_decisions": schemas.ADVISER_DECISIONS_SCHEMA,
    "followups": schemas.FOLLOWUPS_SCHEMA,
    "upload_rows": schemas.UPLOAD_ROWS_SCHEMA,
}


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table_name), _SCHEMAS[table_name])


def stream_watchlist_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the watchlist from ``live_cases`` and upsert into it from the assessments stream."""
    store = CaseStore(spark, output_dir or new_scratch_path(spark, "streamed-cases"))
    store.seed_watchlist(read_live_cases(spark, data_dir))
    await_termination(
        cases.maintain_watchlist(
            _read_table_stream(spark, data_dir, "assessments"), store
        )
    )
    return store.watchlist.read().select(
        "student_id",
        "programme",
        PREDICTED_CGPA,
        PROBABILITY,
        "risk_level",
        "assessment_id",
    )


def stream_interventions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each flagged student's current intervention from the adviser decisions stream."""
    watchlist_df = read_live_cases(spark, data_dir)
    store = CaseStore(
        spark, output_dir or new_scratch_path(spark, "streamed-cases"), watchlist_df
    )
    await_termination(
        cases.maintain_interventions(
            _read_table_stream(spark, data_dir, "adviser_decisions"), store
        )
    )
    return store.interventions.read().select(
        "student_id",
        "warning_level",
        "decisions",
        "decision_id",
        "selected_intervention",
        "follow_up",
        "status",
    )


def stream_followup_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append streamed follow-ups to the log and return an alert for each GPA decline."""
    watchlist_df = read_live_cases(spark, data_dir)
    store = CaseStore(
        spark, output_dir or new_scratch_path(spark, "streamed-cases"), watchlist_df
    )
    await_termination(
        cases.maintain_followup_log(
            _read_table_stream(spark, data_dir, "followups"), store
        )
    )
    declining_df = store.followups.read().filter(
        F.col("progress_status") == "DECLINING"
    )
    return declining_df.select(
        "followup_id",
        "student_id",
        "intervention",
        "risk_level",
        "previous_gpa",
        "current_gpa",
        "gpa_change",
    )


def stream_daily_risk_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily risk distribution from the assessments stream."""
    monitor = DailyRiskMonitor(
        spark, output_dir or new_scratch_path(spark, "daily-risk")
    )
    await_termination(
        monitor.follow(_read_table_stream(spark, data_dir, "assessments"))
    )
    return monitor.counts.read()


def stream_upload_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each upload's data quality counts from the upload rows stream."""
    monitor = UploadQualityMonitor(
        spark, output_dir or new_scratch_path(spark, "upload-quality")
    )
    await_termination(
        monitor.follow(_read_table_stream(spark, data_dir, "upload_rows"))
    )
    return monitor.counts.read()
