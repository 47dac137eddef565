"""Decision rules for pupils, expressed over course record columns.

The rules flag observable indicators for an adviser to review and do not imply causation. Null
values never satisfy a condition.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwatch.functions.risk import is_urgent
from cohortwatch.functions.text import matching_codes

PASS_MARK = 10
TARGET_MARK = 12
LOWEST_GRADE, HIGHEST_GRADE = 0.0, 20.0

# Maps each support type, in recommendation order, to the risk factors that trigger it.
_FACTORS_BY_SUPPORT = {
    "REMEDIAL": ("PAST_FAILURES",),
    "ATTENDANCE": ("ABSENCE_HIGH", "ABSENCE_ELEVATED"),
    "STUDY_PLAN": ("STUDY_LOW",),
    "REVISION": ("G1_LOW",),
    "TUTORING": ("G2_LOW",),
    "TIME_MANAGEMENT": ("SOCIAL_HIGH",),
    "WELFARE": ("HEALTH_LOW",),
    "FAMILY_SUPPORT": ("FAMILY_LOW",),
}


def _risk_conditions() -> dict[str, Column]:
    g2, absences = F.col("g2"), F.col("absences")
    return {
        "G2_LOW": g2 < PASS_MARK,
        "G2_BELOW_TARGET": (g2 >= PASS_MARK) & (g2 < TARGET_MARK),
        "G1_LOW": F.col("g1") < PASS_MARK,
        "PAST_FAILURES": F.col("failures") > 0,
        "ABSENCE_HIGH": absences > 10,
        "ABSENCE_ELEVATED": (absences > 5) & (absences <= 10),
        "STUDY_LOW": F.col("studytime") < 2,
        "SOCIAL_HIGH": F.col("goout") >= 4,
        "HEALTH_LOW": F.col("health") <= 2,
        "FAMILY_LOW": F.col("famrel") <= 2,
    }


def fail_label(grade: Column, pass_mark: int = PASS_MARK) -> Column:
    """Return 1 if the grade is below the pass mark, otherwise 0 (including for null grades)."""
    return F.when(grade < pass_mark, 1).otherwise(0)


def clamp_grade(grade: Column) -> Column:
    """Clamp a predicted grade to the grading scale, preserving nulls."""
    return (
        F.when(grade < LOWEST_GRADE, LOWEST_GRADE)
        .when(grade > HIGHEST_GRADE, HIGHEST_GRADE)
        .otherwise(grade)
    )


def risk_factors() -> Column:
    """Return an array of a pupil's risk factor codes, or ``["NONE"]`` if none apply."""
    return matching_codes(_risk_conditions(), otherwise="NONE")


def strengths() -> Column:
    """Return an array of a pupil's strength codes, which may be empty."""
    return matching_codes(
        {
            "G2_STRONG": F.col("g2") >= TARGET_MARK,
            "G1_STRONG": F.col("g1") >= TARGET_MARK,
            "ABSENCE_LOW": F.col("absences") <= 2,
            "STUDY_STEADY": F.col("studytime") >= 3,
            "NO_FAILURES": F.col("failures") == 0,
            "AIMS_HIGHER": F.col("higher") == "yes",
        }
    )


def interventions(risk_level: Column) -> Column:
    """Return the intervention codes for a pupil's risk level and factors, or ``["ROUTINE"]``."""
    risk_conditions = _risk_conditions()
    support_conditions = {"ADVISER_REVIEW": is_urgent(risk_level)}
    for support, factors in _FACTORS_BY_SUPPORT.items():
        support_conditions[support] = reduce(
            or_, (risk_conditions[factor] for factor in factors)
        )
    return matching_codes(support_conditions, otherwise="ROUTINE")
