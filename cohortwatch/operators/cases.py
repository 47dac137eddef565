"""Transformations for the case workflow: watchlist entries, interventions and follow-ups.

A watchlist is unique on student_id. Logs are either reduced to one row per student before being
joined to it or joined with ``skew_lookup_join``, so hot keys such as UNASSIGNED don't cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.execution import checkpoint_reliably
from cohortwatch.functions import gpa, risk
from cohortwatch.functions.risk import CgpaBoundaries
from cohortwatch.functions.text import (
    UNKNOWN_NAME,
    clean_student_id,
    clean_student_name,
    trim_to_null,
)
from cohortwatch.operators.grouping import latest_per_key
from cohortwatch.operators.joins import skew_lookup_join
from cohortwatch.operators.reshaping import union_all
from cohortwatch.operators.screening import (
    with_advice_codes,
    with_priority,
    with_review_position,
)
from cohortwatch.operators.windows import row_number, with_windows
from cohortwatch.schemas import PREDICTED_CGPA, PROBABILITY, has_column

DECISION_FIELDS = ("selected_intervention", "follow_up", "status", "adviser_note")

# Defaults for intervention records, used only when the column is missing from the watchlist schema.
_CASE_DEFAULTS = {"student_name": UNKNOWN_NAME, "programme": "N/A"}

# Columns of the assessment log that describe the log entry or a later outcome, not the case.
_LOG_ONLY_COLUMNS = ("batch_id", "assessed_at", "final_cgpa")


def with_clean_identity(assessments: DataFrame) -> DataFrame:
    """Trim student ids and names, replacing blank or missing values with placeholders."""

    def string_or_empty(name: str) -> Column:
        return (
            F.col(name).cast("string") if has_column(assessments, name) else F.lit("")
        )

    return assessments.withColumns(
        {
            "student_id": clean_student_id(string_or_empty("student_id")),
            "student_name": clean_student_name(string_or_empty("student_name")),
        }
    )


def filter_identified_assessments(assessments: DataFrame) -> DataFrame:
    """Trim student_id and drop assessments where it is null or blank."""
    trimmed = assessments.withColumn("student_id", trim_to_null(F.col("student_id")))
    return trimmed.filter(F.col("student_id").isNotNull())


def filter_flagged_assessments(assessments: DataFrame) -> DataFrame:
    """Return assessments at moderate risk or above, with cleaned ids and names and a risk_level."""
    probability = F.col(PROBABILITY)
    flagged = with_clean_identity(
        assessments.filter(probability >= risk.GPA_RISK_THRESHOLDS.moderate)
    )
    return flagged.withColumn(
        "risk_level", risk.risk_level_from_probability(probability)
    )


def build_new_cases(assessments: DataFrame) -> DataFrame:
    """Build a watchlist row from each student's latest flagged assessment."""
    flagged = filter_flagged_assessments(assessments).drop(*_LOG_ONLY_COLUMNS)
    return latest_per_key(flagged, ["student_id"], ["assessment_id"])


def filter_flagged_cases(watchlist: DataFrame) -> DataFrame:
    """Return the cases whose stored risk_level is a flagged level."""
    return watchlist.filter(risk.is_flagged(F.col("risk_level")))


def _watchlist_membership(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("student_id", F.lit(True).alias("on_watchlist"))


def verify_saved(
    flagged: DataFrame, watchlist: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's distinct flagged students (``expected``) and those saved (``verified``)."""
    students = flagged.select(*by, "student_id").distinct()
    saved = _watchlist_membership(watchlist)
    if by:
        joined = skew_lookup_join(
            students, saved, ["student_id"], students.columns, keys_like=flagged
        )
    else:
        joined = students.join(saved, "student_id", "left")
    expected = F.count("*")
    verified = F.count("on_watchlist")
    return joined.groupBy(*by).agg(
        expected.alias("expected"),
        verified.alias("verified"),
        (expected == verified).alias("complete"),
    )


def get_first_assessments(assessments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each student's assessment count, first assessment and watchlist membership.

    ``assessments`` must already be deduplicated.
    """
    record = F.struct(*(name for name in assessments.columns if name != "student_id"))
    students = assessments.groupBy(
        clean_student_id(F.col("student_id")).alias("student_id")
    ).agg(
        F.count("*").alias("assessments"),
        F.min_by(record, "assessment_id").alias("first"),
    )
    return students.join(_watchlist_membership(watchlist), "student_id", "left").select(
        "student_id",
        "assessments",
        "first.*",
        F.isnotnull("on_watchlist").alias("on_watchlist"),
    )


def find_recovered_cases(watchlist: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return the flagged cases of students whose latest scored assessment is LOW."""
    scored = filter_identified_assessments(assessments).filter(
        F.col(PROBABILITY).isNotNull()
    )
    latest = scored.groupBy("student_id").agg(
        F.max("assessment_id").alias("assessment_id"),
        F.max_by(PROBABILITY, "assessment_id").alias("latest_probability"),
    )
    low_risk = latest.filter(
        risk.risk_level_from_probability(F.col("latest_probability")) == "LOW"
    )
    cases = filter_flagged_cases(watchlist).select(
        "student_id", F.col("risk_level").alias("stored_level")
    )
    return cases.join(low_risk, "student_id")


def filter_cases(
    watchlist: DataFrame,
    levels: Sequence[str] = risk.URGENT_LEVELS,
    programme: str | None = None,
) -> DataFrame:
    """Filter cases by risk level and, optionally, programme. Empty ``levels`` matches no rows."""
    filtered = watchlist.filter(F.col("risk_level").isin(list(levels)))
    return (
        filtered
        if programme is None
        else filtered.filter(F.col("programme") == programme)
    )


def review_queue(cases: DataFrame, boundaries: CgpaBoundaries) -> DataFrame:
    """Add each case's review ``position``, priority and advice codes."""
    return with_advice_codes(
        with_priority(with_review_position(cases, "student_id")), boundaries
    )


def count_cases_by_level(
    cases: DataFrame, levels: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's cases at each of the given risk levels, along with their ``total``."""
    level = F.col("risk_level")
    total = F.count_if(level.isin(list(levels))).alias("total")
    return cases.groupBy(*by).agg(total, *risk.level_counts(level, levels))


def summarise_by_programme(watchlist: DataFrame) -> DataFrame:
    """Count flagged cases by level: overall at position 0, then per programme in sorted order."""
    counts = checkpoint_reliably(
        count_cases_by_level(watchlist, risk.FLAGGED_LEVELS, by=["programme"])
    )
    count_cols = counts.columns[1:]
    overall = counts.agg(
        F.lit(0).alias("position"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols),
    )
    programme_counts = counts.filter(F.col("programme").isNotNull())
    numbered = with_windows(programme_counts, [], ["programme"], position=row_number())
    return union_all([overall, numbered]).select(
        F.col("position").cast("int"), *counts.columns
    )


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest saved decision for each student."""
    projected = decisions.select("student_id", *DECISION_FIELDS, "decision_id")
    return latest_per_key(projected, ["student_id"], ["decision_id"])


def build_intervention_records(
    current_decisions: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Join each student's current decision to their flagged case, dropping unmatched rows."""
    defaults = {
        k: F.lit(v) for k, v in _CASE_DEFAULTS.items() if not has_column(watchlist, k)
    }
    cases = with_priority(filter_flagged_cases(watchlist).withColumns(defaults)).select(
        "student_id",
        "student_name",
        "programme",
        F.col("risk_level").alias("warning_level"),
        PROBABILITY,
        PREDICTED_CGPA,
        "intervention_priority",
    )
    return cases.join(current_decisions, "student_id")


def find_unmatched_decisions(decisions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the distinct decisions for students who have no flagged case."""
    flagged_ids = filter_flagged_cases(watchlist).select("student_id")
    return skew_lookup_join(
        decisions.distinct(),
        flagged_ids,
        on=["student_id"],
        identity=["decision_id"],
        how="left_anti",
        keys_like=decisions,
    )


def _coalesce_baseline_gpa(*gpas: Column) -> Column:
    return F.coalesce(*gpas, F.lit(gpa.DEFAULT_BASELINE_GPA))


def compute_baseline_gpas(advised: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each advised student's baseline GPA for measuring progress, and its source."""
    students = advised.select("student_id").distinct()
    cases = watchlist.withColumn("has_case", F.lit(True))
    source = F.coalesce(
        F.concat(F.lit("gpa_"), gpa.last_level().cast("string")), F.lit("default")
    )
    return students.join(cases, "student_id", "left").select(
        "student_id",
        F.isnotnull("has_case").alias("has_case"),
        _coalesce_baseline_gpa(gpa.last_gpa()).alias("baseline_gpa"),
        source.alias("source"),
    )


def evaluate_followups(followups: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build follow-up log records with gpa_change, progress_status and the case's risk_level.

    A missing previous GPA falls back to the case's latest GPA, then to the default baseline.
    """
    cases = watchlist.select(
        "student_id", "risk_level", gpa.last_gpa().alias("case_gpa")
    )
    previous_gpa = _coalesce_baseline_gpa(F.col("previous_gpa"), F.col("case_gpa"))
    gpa_change = F.col("current_gpa") - previous_gpa
    return skew_lookup_join(
        followups, cases, ["student_id"], identity=["followup_id"]
    ).select(
        "followup_id",
        "student_id",
        "intervention",
        previous_gpa.alias("previous_gpa"),
        "current_gpa",
        gpa_change.alias("gpa_change"),
        gpa.classify_trend(gpa_change).alias("progress_status"),
        "followup_note",
        "risk_level",
    )


def outcomes_by_intervention(followup_log: DataFrame) -> DataFrame:
    """Aggregate GPA outcomes per intervention type, using each student's latest follow-up for it."""
    latest = followup_log.groupBy("student_id", "intervention").agg(
        F.max_by("gpa_change", "followup_id").alias("gpa_change")
    )
    status = gpa.classify_trend(F.col("gpa_change"))
    outcomes = latest.groupBy("intervention").agg(
        F.count("*").alias("students"),
        *(
            F.count_if(status == name).alias(name.lower())
            for name in ("IMPROVING", "STABLE", "DECLINING")
        ),
        F.avg("gpa_change").alias("mean_change"),
    )
    return outcomes.withColumn("improving_rate", F.col("improving") / F.col("students"))


def summarise_backlog(
    watchlist: DataFrame, decisions: DataFrame, followups: DataFrame
) -> DataFrame:
    """Count flagged cases by intervention and follow-up status, per programme and risk level."""
    decision_status = decisions.groupBy("student_id").agg(
        F.max_by(F.col("status") == "Completed", "decision_id").alias("is_completed")
    )
    followup_counts = followups.groupBy("student_id").agg(F.count("*").alias("checks"))
    is_completed = F.col("is_completed")
    return (
        filter_flagged_cases(watchlist)
        .join(decision_status, "student_id", "left")
        .join(followup_counts, "student_id", "left")
        .groupBy("programme", "risk_level")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(is_completed.isNull()).alias("undecided"),
            F.count_if(~is_completed).alias("ongoing"),
            F.count_if(is_completed).alias("completed"),
            F.count_if(is_completed.isNotNull() & F.col("checks").isNull()).alias(
                "unchecked"
            ),
        )
    )


def get_case_status(
    watchlist: DataFrame, interventions: DataFrame, followup_log: DataFrame
) -> DataFrame:
    """Return each case's risk level, current intervention and latest follow-up progress."""
    progress = followup_log.groupBy("student_id").agg(
        F.count("*").alias("followups"),
        F.max_by("gpa_change", "followup_id").alias("gpa_change"),
    )
    current_interventions = interventions.select(
        "student_id", "selected_intervention", "status"
    )
    return (
        watchlist.select("student_id", "risk_level")
        .join(current_interventions, "student_id", "left")
        .join(progress, "student_id", "left")
        .fillna(0, ["followups"])
        .withColumn("progress_status", gpa.classify_trend(F.col("gpa_change")))
    )
