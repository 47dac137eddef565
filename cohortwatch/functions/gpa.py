"""Decision rules for university students, expressed over their yearly GPA columns.

All arithmetic uses doubles. Do not rearrange the comparisons, as floating-point rounding
changes the result at the threshold: 2.3 - 2.0 is slightly less than 0.30.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwatch.functions.risk import TREND_MARGIN, CgpaBoundaries
from cohortwatch.functions.text import matching_codes, translate
from cohortwatch.schemas import GPA_BY_LEVEL, GPA_COLUMNS

LOWEST_GPA, HIGHEST_GPA = 0.0, 5.0

# Baseline for measuring progress when there is no prior data for a student.
DEFAULT_BASELINE_GPA = 1.80

# Risk factors and recommendations use a smaller GPA change threshold than the reported trend.
ADVICE_MARGIN = 0.25

# Recommended actions for each flagged risk level.
_ACTIONS_BY_RISK_LEVEL = {
    "CRITICAL": ["IMMEDIATE_REVIEW", "SUPPORT_PLAN"],
    "HIGH": ["PRIORITY_CONSULT", "REMEDIAL"],
    "MODERATE": ["MONITOR_NEXT", "SUPPORT_WEAK_COURSES"],
}


def first_gpa() -> Column:
    """Return the earliest non-null yearly GPA."""
    return F.coalesce(*GPA_COLUMNS)


def last_gpa() -> Column:
    """Return the latest non-null yearly GPA."""
    return F.coalesce(*reversed(GPA_COLUMNS))


def _levels_with_gpa() -> list[Column]:
    return [
        F.when(F.col(name).isNotNull(), level) for level, name in GPA_BY_LEVEL.items()
    ]


def first_level() -> Column:
    """Return the study level of the earliest non-null GPA."""
    return F.least(*_levels_with_gpa())


def last_level() -> Column:
    """Return the study level of the latest non-null GPA."""
    return F.greatest(*_levels_with_gpa())


def gpa_change() -> Column:
    """Return the latest GPA minus the earliest: 0 if there is only one, null if there are none."""
    return last_gpa() - first_gpa()


def trajectory_delta(available_columns: list[str]) -> Column:
    """Return the GPA change from the first year to the last year in ``available_columns``.

    The columns are selected once per table so that all students are compared over the same
    period. The result is null if either GPA is missing.
    """
    first_column, *later_columns = GPA_COLUMNS
    later_columns = [name for name in later_columns if name in available_columns]
    if first_column not in available_columns or not later_columns:
        return F.lit(None).cast("double")
    return F.col(later_columns[-1]) - F.col(first_column)


def classify_trend(change: Column) -> Column:
    """Classify a GPA change as IMPROVING, DECLINING or STABLE, preserving nulls."""
    return (
        F.when(change >= TREND_MARGIN, "IMPROVING")
        .when(change <= -TREND_MARGIN, "DECLINING")
        .when(change.isNotNull(), "STABLE")
    )


def standing(boundaries: CgpaBoundaries) -> Column:
    """Bucket the latest GPA by historical final CGPA quantiles; null if there is no GPA."""
    latest_gpa = last_gpa()
    return (
        F.when(latest_gpa <= boundaries.q25, "AT_OR_BELOW_Q25")
        .when(latest_gpa <= boundaries.q50, "AT_OR_BELOW_MEDIAN")
        .when(latest_gpa.isNotNull(), "ABOVE_MEDIAN")
    )


def standing_boundary(boundaries: CgpaBoundaries) -> Column:
    """Return the quantile value that the ``standing`` code refers to."""
    latest_gpa = last_gpa()
    return (
        F.when(latest_gpa <= boundaries.q25, boundaries.q25)
        .when(latest_gpa.isNotNull(), boundaries.q50)
        .cast("double")
    )


def evidence_codes(boundaries: CgpaBoundaries) -> Column:
    """Return a student's standing and trend codes, or an empty array if there is no GPA."""
    codes = F.array(standing(boundaries), classify_trend(gpa_change()))
    return F.when(last_gpa().isNotNull(), codes).otherwise(F.array())


def _has_declined() -> Column:
    return last_gpa() < first_gpa() - ADVICE_MARGIN


def _has_improved() -> Column:
    return last_gpa() > first_gpa() + ADVICE_MARGIN


def _factor_struct(code: str, study_level: int | None = None) -> Column:
    gpa = F.lit(None) if study_level is None else F.col(GPA_BY_LEVEL[study_level])
    return F.struct(
        F.lit(code).alias("factor"),
        F.lit(study_level).cast("int").alias("study_level"),
        gpa.cast("double").alias("gpa"),
    )


def risk_factors(boundaries: CgpaBoundaries) -> Column:
    """Return a student's risk factors as an array of (factor, study_level, gpa) structs.

    Low-GPA years come first, then the trend. If no factor applies, the only entry is NONE.
    """
    low_gpa_factors = [
        F.when(F.col(name) < boundaries.q25, _factor_struct("GPA_LOW", level))
        for level, name in GPA_BY_LEVEL.items()
    ]
    declining_factor = F.when(_has_declined(), _factor_struct("DECLINING"))
    improving_factor = F.when(_has_improved(), _factor_struct("IMPROVING"))
    factors = F.array_compact(
        F.array(*low_gpa_factors, declining_factor, improving_factor)
    )
    return F.when(F.size(factors) > 0, factors).otherwise(
        F.array(_factor_struct("NONE"))
    )


def recommended_actions(risk_level: Column, boundaries: CgpaBoundaries) -> Column:
    """Return the support codes for a risk level, followed by any GPA-triggered review codes."""
    support_codes = F.coalesce(
        translate(risk_level, _ACTIONS_BY_RISK_LEVEL), F.lit(["ROUTINE"])
    )
    review_codes = matching_codes(
        {
            "REVIEW_DECLINE": _has_declined(),
            "REVIEW_LOW_GPA": F.least(*GPA_COLUMNS) < boundaries.q25,
        }
    )
    return F.concat(support_codes, review_codes)


def low_performance_label(
    final_cgpa: Column, threshold: Column | float | None
) -> Column:
    """Return 1 if the final CGPA is at or below the threshold, otherwise 0."""
    return F.when(final_cgpa <= threshold, 1).otherwise(0)


def cell_error_code(raw_value: Column, parsed_value: Column) -> Column:
    """Return NOT_NUMERIC or OUT_OF_RANGE for an invalid GPA cell, otherwise null."""
    return F.when(raw_value.isNotNull() & parsed_value.isNull(), "NOT_NUMERIC").when(
        ~parsed_value.between(LOWEST_GPA, HIGHEST_GPA), "OUT_OF_RANGE"
    )
