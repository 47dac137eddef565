"""Risk levels, their classification rules and the corresponding intervention priorities."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwatch.functions.text import translate

RISK_LEVELS = ("LOW", "MODERATE", "HIGH", "CRITICAL")
FLAGGED_LEVELS = ("MODERATE", "HIGH", "CRITICAL")
URGENT_LEVELS = ("HIGH", "CRITICAL")

# Intervention priority for each risk level; the course and GPA tracks use different labels.
COURSE_PRIORITIES = {
    "LOW": "LOW",
    "MODERATE": "MEDIUM",
    "HIGH": "HIGH",
    "CRITICAL": "URGENT",
}
GPA_PRIORITIES = {
    "LOW": "ROUTINE",
    "MODERATE": "MONITOR",
    "HIGH": "PRIORITY",
    "CRITICAL": "URGENT",
}

# Minimum absolute GPA change for a trend to count as improving or declining.
TREND_MARGIN = 0.30


@dataclass(frozen=True)
class RiskThresholds:
    """Minimum probability (inclusive) for each risk level above LOW."""

    moderate: float
    high: float
    critical: float


COURSE_RISK_THRESHOLDS = RiskThresholds(moderate=0.30, high=0.60, critical=0.80)
GPA_RISK_THRESHOLDS = RiskThresholds(moderate=0.35, high=0.60, critical=0.80)


@dataclass(frozen=True)
class CgpaBoundaries:
    """Lower quartile and median of historical final CGPAs; None if there is no history."""

    q25: float | None
    q50: float | None


def risk_level_from_probability(
    probability: Column, thresholds: RiskThresholds = GPA_RISK_THRESHOLDS
) -> Column:
    """Map a probability to a risk level, preserving nulls for unscored students."""
    return (
        F.when(probability >= thresholds.critical, "CRITICAL")
        .when(probability >= thresholds.high, "HIGH")
        .when(probability >= thresholds.moderate, "MODERATE")
        .when(probability.isNotNull(), "LOW")
    )


def composite_level(
    predicted_cgpa: Column,
    probability: Column,
    gpa_change: Column,
    boundaries: CgpaBoundaries,
    thresholds: RiskThresholds = GPA_RISK_THRESHOLDS,
) -> Column:
    """Return the highest risk level implied by the predicted CGPA, probability or GPA decline.

    Null inputs are ignored and the default is LOW, so the result is never null.
    """
    q25, q50 = (
        F.lit(value).cast("double") for value in (boundaries.q25, boundaries.q50)
    )
    prediction_severity = (
        F.when(predicted_cgpa <= q25, 3)
        .when(predicted_cgpa <= (q25 + q50) / 2, 2)
        .when(predicted_cgpa <= q50, 1)
    )
    probability_severity = severity(
        risk_level_from_probability(probability, thresholds)
    )
    decline_severity = F.when(gpa_change <= -TREND_MARGIN, 1)
    max_severity = F.greatest(
        prediction_severity, probability_severity, decline_severity, F.lit(0)
    )
    return F.lit(list(RISK_LEVELS))[max_severity]


def severity(risk_level: Column) -> Column:
    """Map a risk level to its rank, from 0 (LOW) to 3 (CRITICAL); null for unknown levels."""
    return translate(risk_level, {name: rank for rank, name in enumerate(RISK_LEVELS)})


def is_flagged(risk_level: Column) -> Column:
    """Return whether the risk level requires an early-warning case."""
    return risk_level.isin(*FLAGGED_LEVELS)


def is_urgent(risk_level: Column) -> Column:
    """Return whether the risk level is HIGH or CRITICAL."""
    return risk_level.isin(*URGENT_LEVELS)


def course_priority(risk_level: Column) -> Column:
    """Return a pupil's intervention priority, or null if the risk level is unknown."""
    return translate(risk_level, COURSE_PRIORITIES)


def gpa_priority(risk_level: Column) -> Column:
    """Return a student's intervention priority, or MONITOR if the risk level is unknown."""
    return F.coalesce(translate(risk_level, GPA_PRIORITIES), F.lit("MONITOR"))


def level_counts(
    risk_level: Column, levels: Sequence[str] = RISK_LEVELS
) -> list[Column]:
    """Return one row count aggregate per risk level, aliased to the lowercase level name."""
    return [F.count_if(risk_level == name).alias(name.lower()) for name in levels]
