"""Reports on a screened cohort. The input has one row per assessment, with its risk_level."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.execution import checkpoint_reliably
from cohortwatch.functions.risk import (
    RISK_LEVELS,
    URGENT_LEVELS,
    is_flagged,
    is_urgent,
    level_counts,
)
from cohortwatch.operators.grouping import aggregate_with_total, safe_divide
from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.operators.screening import review_order
from cohortwatch.operators.windows import desc_sort_keys, lag, row_number, with_windows
from cohortwatch.schemas import PREDICTED_CGPA, PROBABILITY

QUEUE_LENGTH = 15

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _count_flagged() -> Column:
    return F.count_if(is_flagged(F.col("risk_level")))


def _count_urgent() -> Column:
    return F.count_if(is_urgent(F.col("risk_level")))


def summarise_cohort(screened: DataFrame) -> DataFrame:
    """Return one row of summary metrics, with an overall status of 'critical', 'high' or 'clear'."""
    totals = screened.agg(
        F.count("*").alias("screened"),
        F.avg(PREDICTED_CGPA).alias("mean_predicted_cgpa"),
        *level_counts(F.col("risk_level")),
        _count_flagged().alias("flagged"),
        _count_urgent().alias("high_or_critical"),
    )
    status = F.when(F.col("critical") > 0, "critical").when(F.col("high") > 0, "high")
    return totals.withColumns(
        {
            "flagged_rate": safe_divide(F.col("flagged"), F.col("screened")),
            "critical_rate": safe_divide(F.col("critical"), F.col("screened")),
            "status": status.otherwise("clear"),
        }
    )


def summarise_screenings(screened: DataFrame, by: str) -> DataFrame:
    """Count the analysed, flagged, HIGH and CRITICAL students in each screening."""
    return screened.groupBy(by).agg(
        F.count("*").alias("analysed"),
        _count_flagged().alias("flagged"),
        *level_counts(F.col("risk_level"), URGENT_LEVELS),
    )


def rank_programmes_by_risk(screened: DataFrame) -> DataFrame:
    """Compute risk metrics per programme and rank programmes by their share of flagged students."""
    student_count = F.count("student_id")
    metrics = screened.groupBy("programme").agg(
        student_count.alias("students"),
        F.avg(PROBABILITY).alias("mean_probability"),
        F.avg(PREDICTED_CGPA).alias("mean_predicted_cgpa"),
        _count_flagged().alias("flagged"),
        _count_urgent().alias("high_or_critical"),
        F.try_divide(_count_flagged(), student_count).alias("attention_rate"),
    )
    # Checkpoint: ranking reads the metrics more than once, and a recomputed mean can round differently.
    order = [
        *desc_sort_keys(F.col("attention_rate")),
        *desc_sort_keys(F.col("mean_probability")),
    ]
    ranked = with_windows(
        checkpoint_reliably(metrics), [], [*order, "programme"], position=row_number()
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def priority_queue(screened: DataFrame, limit: int = QUEUE_LENGTH) -> DataFrame:
    """Return the most urgent HIGH and CRITICAL assessments, with a 1-based ``position``."""
    order = review_order("assessment_id")
    top = screened.filter(is_urgent(F.col("risk_level"))).orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def count_by_levels(
    screened: DataFrame, level_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``assessments`` and compute ``extra_aggs`` for every combination of risk levels."""
    combinations = create_literal_df(
        screened.sparkSession,
        list(product(RISK_LEVELS, repeat=len(level_cols))),
        ", ".join(f"{name} string" for name in level_cols),
    )
    counts = screened.groupBy(*level_cols).agg(
        F.count("*").alias("assessments"), *extra_aggs
    )
    return combinations.join(counts, level_cols, "left").fillna(0, ["assessments"])


def outcomes_by_level(screened: DataFrame, boundary: float | None) -> DataFrame:
    """Count students with a final CGPA per risk level, and those at or below ``boundary``."""
    final_cgpa = F.col("final_cgpa")
    finished_count = F.count(final_cgpa)
    low_outcome_count = F.count_if(final_cgpa <= boundary)
    return count_by_levels(
        screened,
        ["risk_level"],
        finished_count.alias("finished"),
        low_outcome_count.alias("low_outcomes"),
        F.try_divide(low_outcome_count, finished_count).alias("observed_rate"),
        F.avg(F.when(final_cgpa.isNotNull(), F.col(PROBABILITY))).alias(
            "mean_probability"
        ),
    ).fillna(0, ["finished", "low_outcomes"])


def count_level_transitions(screened: DataFrame) -> DataFrame:
    """Count level transitions between consecutive assessments, and the distinct students in each."""
    lagged = with_windows(
        screened.select("student_id", "assessment_id", "risk_level"),
        by=["student_id"],
        order=["assessment_id"],
        from_level=lag("risk_level"),
    )
    return (
        lagged.filter(F.col("from_level").isNotNull())
        .groupBy("from_level", F.col("risk_level").alias("to_level"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("student_id").alias("students"),
        )
    )


def estimate_distinct_students(screened: DataFrame, by: str) -> DataFrame:
    """Estimate distinct counts of assessed and ever-flagged students, overall and per group."""
    id_cols = {
        "students": F.col("student_id"),
        "flagged_students": F.when(
            is_flagged(F.col("risk_level")), F.col("student_id")
        ),
    }
    sketches = screened.groupBy(by).agg(
        *(
            F.hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
            for name, column in id_cols.items()
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in id_cols
    ]
    return aggregate_with_total(sketches, by, *estimates)
