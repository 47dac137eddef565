"""Queries over ``course_records`` and ``course_assessments``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.functions import course as rules
from cohortwatch.functions.messages import describe_codes
from cohortwatch.functions.text import join_codes
from cohortwatch.jobs import course_analysis
from cohortwatch.operators import sampling
from cohortwatch.operators.features import Preparation, build_sparse_matrix
from cohortwatch.operators.screening import screen_pupils
from cohortwatch.schemas import COURSE_FEATURES, RECORD_KEY
from cohortwatch.session import new_scratch_path
from cohortwatch.sources.outputs import new_run
from cohortwatch.sources.tables import read_table


def course_analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Report a final-grade histogram, pass/fail counts and mean grade by study time and absences."""
    records_df = read_table(spark, data_dir, "course_records")
    output_dir = output_dir or new_scratch_path(spark, "course-analysis")
    return course_analysis.analyse_course(records_df, output_dir, models_dir).table(
        "report"
    )


def course_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pupil's strength codes and their count."""
    return read_table(spark, data_dir, "course_records").select(
        "record_id",
        join_codes(rules.strengths()).alias("strengths"),
        F.size(rules.strengths()).alias("strength_count"),
    )


def match_across_subjects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return candidate pairs of math and Portuguese records that may belong to the same pupil."""
    records_df = read_table(spark, data_dir, "course_records")
    run = course_analysis.match_pupils(
        records_df, output_dir or new_scratch_path(spark, "pupil-pairs")
    )
    return run.table("pairs").select(
        "record_id_x",
        "record_id_y",
        "school",
        "absences_x",
        "absences_y",
        "g3_x",
        "g3_y",
    )


def screen_course(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen scored pupils for warnings, risk factors and interventions, and export to CSV."""
    screened_df = screen_pupils(read_table(spark, data_dir, "course_assessments"))
    with new_run(
        spark, output_dir or new_scratch_path(spark, "course-screening")
    ) as run:
        run.write_csv("screening", screened_df)
    return screened_df.select(
        "entry_id",
        "predicted_grade",
        "early_warning",
        "intervention_priority",
        "risk_factors",
        "interventions",
    )


def pupil_advice_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each scored pupil's risks, strengths and recommended support as text for teachers."""
    screened_df = screen_pupils(read_table(spark, data_dir, "course_assessments"))
    return screened_df.select(
        "entry_id",
        "early_warning",
        join_codes(describe_codes(rules.risk_factors())).alias("risks"),
        join_codes(describe_codes(rules.strengths())).alias("strengths"),
        join_codes(describe_codes(rules.interventions(F.col("early_warning")))).alias(
            "support"
        ),
    )


def course_preprocessor_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each feature's imputation value, scaling and category count on the graded records."""
    records_df = read_table(spark, data_dir, "course_records")
    output_dir = output_dir or new_scratch_path(spark, "course-preparation")
    return course_analysis.fit_course_preprocessing(records_df, output_dir).table(
        "statistics"
    )


def course_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the sparse feature matrix for all pupils, with preprocessing fit on graded records."""
    records_df = read_table(spark, data_dir, "course_records")
    output_dir = output_dir or new_scratch_path(spark, "course-preparation")
    run = course_analysis.fit_course_preprocessing(records_df, output_dir)
    statistics_rows = run.table("statistics").collect()
    preprocessor = Preparation.from_statistics(statistics_rows, COURSE_FEATURES)
    return build_sparse_matrix(
        records_df, "record_id", preprocessor, run.table("categories")
    )
