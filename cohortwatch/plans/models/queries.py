"""Queries that train models on ``course_records``, ``graduates`` or the source workbooks."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.execution import checkpoint_reliably, ensure_parallelism
from cohortwatch.functions.course import clamp_grade
from cohortwatch.jobs.course_analysis import TOP_FEATURES
from cohortwatch.jobs.institution_training import train_per_institution
from cohortwatch.jobs.workbook_training import train_from_workbooks
from cohortwatch.learning import presets
from cohortwatch.learning.bundle import ModelBundle
from cohortwatch.learning.families import (
    FAIL,
    FINAL_CGPA,
    FINAL_GRADE,
    LOW_PERFORMANCE,
    Boosting,
    Forest,
    Logistic,
    ModelSettings,
    Target,
)
from cohortwatch.operators import metrics
from cohortwatch.operators.history import build_labelled_cohort
from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.schemas import (
    COURSE_FEATURES,
    GPA_FEATURES,
    PREDICTED_CGPA,
    PROBABILITY,
    RECORD_KEY,
    Features,
)
from cohortwatch.session import new_scratch_path
from cohortwatch.sources.tables import read_source_files, read_table

_SCREENING_COLUMNS = (
    "student_id",
    "final_cgpa",
    "low_performance",
    PREDICTED_CGPA,
    PROBABILITY,
)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced low-performance logistic model to convergence and score the cohort."""
    labelled_df = build_labelled_cohort(read_table(spark, data_dir, "graduates"))
    model_specs = {"model": (LOW_PERFORMANCE, Logistic(tolerance=1e-12))}
    bundle = ModelBundle.fit(labelled_df, GPA_FEATURES, RECORD_KEY, model_specs)
    scored_df = bundle.score(labelled_df, model="probability")
    return scored_df.select("record_id", "low_performance", "probability")


def retrain_per_institution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a low-performance model per institution, using its own records and CGPA boundary."""
    graduates_df = read_table(spark, data_dir, "graduates")
    run = train_per_institution(
        graduates_df, output_dir or new_scratch_path(spark, "institutions")
    )
    return run.table("models").select(
        "institution", "records", "q25", "intercept", "coef_100", "coef_200", "coef_300"
    )


def train_gpa_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preset: presets.SearchPreset = presets.QUICK_PRESET,
) -> DataFrame:
    """Run the full GPA pipeline on raw workbooks and return students with source sheet and row."""
    files_df = read_source_files(spark, data_dir, "workbook")
    run = train_from_workbooks(
        files_df, output_dir or new_scratch_path(spark, "workbooks"), preset
    )
    return run.table("screening").select(
        "file_id",
        "sheet_no",
        "row_no",
        *_SCREENING_COLUMNS,
        "risk_level",
        "intervention_priority"
    )
