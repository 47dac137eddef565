"""Derive risk levels, explanations and a review order from model scores.

Scores are read from ordinary columns, so the same rules apply to both new and logged predictions.
Apart from the review order, every transformation here is a projection.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions import course, gpa, risk
from cohortwatch.functions.messages import describe_codes, describe_evidence
from cohortwatch.functions.risk import CgpaBoundaries
from cohortwatch.functions.text import join_codes
from cohortwatch.operators.reshaping import explode_with_position
from cohortwatch.operators.windows import desc_sort_keys, row_number, with_windows
from cohortwatch.schemas import (
    GPA_BY_LEVEL,
    GPA_COLUMNS,
    PREDICTED_CGPA,
    PROBABILITY,
    has_column,
)


def screen_pupils(scored_df: DataFrame) -> DataFrame:
    """Add the clamped grade, warning level, priority, risk factors and interventions.

    Reads the model outputs from raw_grade and risk_score.
    """
    risk_level = risk.risk_level_from_probability(
        F.col("risk_score"), risk.COURSE_RISK_THRESHOLDS
    )
    return scored_df.withColumns(
        {
            "predicted_grade": course.clamp_grade(F.col("raw_grade")),
            "early_warning": risk_level,
            "intervention_priority": risk.course_priority(risk_level),
            "risk_factors": join_codes(course.risk_factors()),
            "interventions": join_codes(course.interventions(risk_level)),
        }
    )


def screen_cohort(scored_df: DataFrame, boundaries: CgpaBoundaries) -> DataFrame:
    """Classify student risk by combining predicted CGPA, probability and GPA decline.

    Adds trajectory_delta, risk_level and intervention_priority.
    """
    delta = gpa.trajectory_delta(scored_df.columns)
    risk_level = risk.composite_level(
        F.col(PREDICTED_CGPA), F.col(PROBABILITY), delta, boundaries
    )
    return with_priority(
        scored_df.withColumns({"trajectory_delta": delta, "risk_level": risk_level})
    )


def screen_live(scored_df: DataFrame) -> DataFrame:
    """Classify student risk by probability alone, adding risk_level and intervention_priority."""
    risk_level = risk.risk_level_from_probability(F.col(PROBABILITY))
    return with_priority(scored_df.withColumn("risk_level", risk_level))


def with_priority(screened_df: DataFrame) -> DataFrame:
    """Add intervention_priority, derived from risk_level."""
    return screened_df.withColumn(
        "intervention_priority", risk.gpa_priority(F.col("risk_level"))
    )


def with_gpa_columns(students_df: DataFrame) -> DataFrame:
    """Add any missing yearly GPA columns as nulls, so that every rule can be evaluated."""
    missing_cols = [name for name in GPA_COLUMNS if not has_column(students_df, name)]
    return students_df.withColumns(
        {name: F.lit(None).cast("double") for name in missing_cols}
    )


def with_advice_codes(screened_df: DataFrame, boundaries: CgpaBoundaries) -> DataFrame:
    """Add risk_evidence and recommended_action as delimited lists of codes."""
    actions = gpa.recommended_actions(F.col("risk_level"), boundaries)
    return with_gpa_columns(screened_df).withColumns(
        {
            "risk_evidence": join_codes(gpa.evidence_codes(boundaries)),
            "recommended_action": join_codes(actions),
        }
    )


def with_advice_text(screened_df: DataFrame, boundaries: CgpaBoundaries) -> DataFrame:
    """Add risk_evidence_text and recommended_action_text: readable ``with_advice_codes`` output."""
    actions = gpa.recommended_actions(F.col("risk_level"), boundaries)
    return with_gpa_columns(screened_df).withColumns(
        {
            "risk_evidence_text": join_codes(describe_evidence(boundaries)),
            "recommended_action_text": join_codes(describe_codes(actions)),
        }
    )


def review_order(tie_break_col: str) -> list[Column]:
    """Return ascending sort keys: highest severity first, then highest probability, nulls last."""
    severity = risk.severity(F.col("risk_level"))
    return [
        *desc_sort_keys(severity),
        *desc_sort_keys(F.col(PROBABILITY)),
        F.col(tie_break_col),
    ]


def with_review_position(
    screened_df: DataFrame, tie_break_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based review ``position`` within each group. ``tie_break_col`` must be unique."""
    return with_windows(
        screened_df, by, review_order(tie_break_col), position=row_number()
    )


def compute_trajectory_evidence(
    students_df: DataFrame, key: str, boundaries: CgpaBoundaries
) -> DataFrame:
    """Return the values supporting each student's risk evidence; all null if there is no GPA."""
    return students_df.select(
        key,
        gpa.first_level().alias("first_level"),
        gpa.first_gpa().alias("first_gpa"),
        gpa.last_level().alias("last_level"),
        gpa.last_gpa().alias("last_gpa"),
        gpa.gpa_change().alias("gpa_change"),
        gpa.classify_trend(gpa.gpa_change()).alias("trajectory"),
        gpa.standing(boundaries).alias("standing"),
        gpa.standing_boundary(boundaries).alias("boundary"),
    )


def unpivot_gpas(students_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot non-null yearly GPAs into rows of ``keep``, 1-based point_no, study_level and gpa."""
    gpa_structs = [
        F.when(
            F.col(name).isNotNull(),
            F.struct(F.lit(level).alias("study_level"), F.col(name).alias("gpa")),
        )
        for level, name in GPA_BY_LEVEL.items()
    ]
    return explode_with_position(
        students_df, keep, F.array_compact(F.array(*gpa_structs)), "point_no"
    )
