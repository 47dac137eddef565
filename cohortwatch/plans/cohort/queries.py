"""Queries over ``assessments``, with CGPA boundaries derived from ``graduates``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.functions import gpa
from cohortwatch.functions.risk import CgpaBoundaries, risk_level_from_probability
from cohortwatch.functions.text import percentage
from cohortwatch.operators import cases, cohort, screening
from cohortwatch.operators.history import compute_cohort_boundaries
from cohortwatch.operators.reshaping import explode_with_position
from cohortwatch.schemas import GPA_COLUMNS, PREDICTED_CGPA, PROBABILITY
from cohortwatch.session import new_scratch_path
from cohortwatch.sources.outputs import new_run
from cohortwatch.sources.tables import read_assessments, read_table


def _load_boundaries(spark: SparkSession, data_dir: str) -> CgpaBoundaries:
    return compute_cohort_boundaries(read_table(spark, data_dir, "graduates"))


def _run_composite_screening(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    signal_cols = ("gpa_100", "gpa_300", PREDICTED_CGPA, PROBABILITY)
    scored_df = read_assessments(spark, data_dir, *columns, *signal_cols)
    return screening.screen_cohort(scored_df, _load_boundaries(spark, data_dir))


def _run_live_screening(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return screening.screen_live(
        read_assessments(spark, data_dir, *columns, PROBABILITY)
    )


def _load_screened_students(spark: SparkSession, data_dir: str) -> DataFrame:
    screened_df = _run_live_screening(
        spark, data_dir, "student_id", "student_name", *GPA_COLUMNS
    )
    return cases.with_clean_identity(screened_df)


def screen_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign risk levels from predicted CGPA, probability and GPA decline, and export to CSV."""
    screened_df = _run_composite_screening(
        spark, data_dir, "student_id", "programme", "gpa_200"
    )
    input_cols = ("programme", *GPA_COLUMNS, PREDICTED_CGPA, PROBABILITY)
    result_cols = ("trajectory_delta", "risk_level", "intervention_priority")
    report_df = screened_df.select(
        "assessment_id", "student_id", *input_cols, *result_cols
    )
    with new_run(
        spark, output_dir or new_scratch_path(spark, "cohort-screening")
    ) as run:
        run.write_csv("screening", report_df)
    return report_df.drop(*input_cols)


def institution_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screened cohort's key metrics, risk distribution and overall status."""
    return cohort.summarise_cohort(_run_composite_screening(spark, data_dir))


def programme_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank programmes by the proportion of students who need attention."""
    screened_df = _run_composite_screening(spark, data_dir, "student_id", "programme")
    return cohort.rank_programmes_by_risk(screened_df)


def priority_queue(
    spark: SparkSession, data_dir: str, length: int = cohort.QUEUE_LENGTH
) -> DataFrame:
    """Return the screened cohort's highest-priority students in adviser review order."""
    screened_df = _run_composite_screening(spark, data_dir, "student_id", "programme")
    output_cols = (
        "assessment_id",
        "student_id",
        "programme",
        PREDICTED_CGPA,
        PROBABILITY,
        "risk_level",
    )
    return cohort.priority_queue(screened_df, length).select("position", *output_cols)


def band_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate probability-only and composite risk levels for scored students."""
    scored_df = _run_composite_screening(spark, data_dir).filter(
        F.col(PROBABILITY).isNotNull()
    )
    levels_df = scored_df.select(
        risk_level_from_probability(F.col(PROBABILITY)).alias("live_level"),
        F.col("risk_level").alias("composite_level"),
    )
    return cohort.count_by_levels(levels_df, levels_df.columns)


def assess_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assessment's cleaned ID and name, risk level, evidence and recommended action."""
    students_df = _load_screened_students(spark, data_dir)
    return screening.with_advice_codes(
        students_df, _load_boundaries(spark, data_dir)
    ).select(
        "assessment_id",
        "student_id",
        "student_name",
        "risk_level",
        "risk_evidence",
        "recommended_action",
    )


def student_advice_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each assessment's evidence and recommended action as text, including the figures."""
    students_df = _load_screened_students(spark, data_dir)
    return screening.with_advice_text(
        students_df, _load_boundaries(spark, data_dir)
    ).select(
        "assessment_id",
        "student_id",
        "risk_level",
        percentage(F.col(PROBABILITY)).alias("risk"),
        "risk_evidence_text",
        "recommended_action_text",
    )


def screening_priority_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all assessments in a global review order, with risk level and priority."""
    ranked_df = screening.with_review_position(
        _run_live_screening(spark, data_dir), "assessment_id"
    )
    return ranked_df.select(
        "assessment_id", "position", PROBABILITY, "risk_level", "intervention_priority"
    )


def screening_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analysed, flagged, high-risk and critical-risk students per screening batch."""
    return cohort.summarise_screenings(
        _run_live_screening(spark, data_dir, "batch_id"), by="batch_id"
    )


def gpa_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assessment's low yearly GPAs and GPA trend as ordered risk factors."""
    risk_factors = gpa.risk_factors(_load_boundaries(spark, data_dir))
    students_df = read_assessments(spark, data_dir, *GPA_COLUMNS)
    return explode_with_position(
        students_df, ["assessment_id"], risk_factors, "position"
    )


def gpa_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per assessment and non-null yearly GPA, for trajectory charts."""
    students_df = read_assessments(spark, data_dir, "student_id", *GPA_COLUMNS)
    series_df = screening.unpivot_gpas(
        students_df, keep=["assessment_id", "student_id"]
    )
    return series_df.select(
        "assessment_id", "study_level", "student_id", "point_no", "gpa"
    )


def warning_level_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students at each risk level whose final CGPA was in the bottom quartile."""
    screened_df = _run_live_screening(spark, data_dir, "final_cgpa")
    return cohort.outcomes_by_level(screened_df, _load_boundaries(spark, data_dir).q25)


def risk_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk level transitions between each student's consecutive scored assessments."""
    scored_df = _run_live_screening(spark, data_dir, "student_id").filter(
        F.col(PROBABILITY).isNotNull()
    )
    return cohort.count_level_transitions(
        cases.filter_identified_assessments(scored_df)
    )


def approx_flagged_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of assessed and flagged students, overall and per programme."""
    students_df = cases.filter_identified_assessments(
        read_table(spark, data_dir, "assessments")
    )
    return cohort.estimate_distinct_students(
        screening.screen_live(students_df), by="programme"
    )
