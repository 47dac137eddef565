"""Queries over ``live_cases``, ``adviser_decisions`` and ``followups``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.functions import gpa
from cohortwatch.functions.risk import URGENT_LEVELS
from cohortwatch.functions.text import fixed_point, percentage, signed_fixed_point
from cohortwatch.jobs.case_management import CaseStore
from cohortwatch.operators import cases
from cohortwatch.operators.history import compute_cohort_boundaries
from cohortwatch.operators.reshaping import build_record_cards
from cohortwatch.operators.screening import compute_trajectory_evidence
from cohortwatch.schemas import GPA_COLUMNS, PREDICTED_CGPA, PROBABILITY
from cohortwatch.session import new_scratch_path
from cohortwatch.sources.outputs import new_run
from cohortwatch.sources.tables import read_assessments, read_live_cases, read_table


def _create_seeded_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CaseStore:
    """Create a case store with its own watchlist, seeded from ``live_cases``."""
    store = CaseStore(spark, output_dir or new_scratch_path(spark, "cases"))
    store.seed_watchlist(read_live_cases(spark, data_dir))
    return store


def _create_linked_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CaseStore:
    """Create a case store that uses ``live_cases`` for case lookups."""
    watchlist_df = read_live_cases(spark, data_dir)
    return CaseStore(
        spark, output_dir or new_scratch_path(spark, "cases"), watchlist_df
    )


def watchlist_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly flagged students, verify the write and return the stored watchlist."""
    store = _create_seeded_store(spark, data_dir, output_dir)
    return store.update_watchlist(read_table(spark, data_dir, "assessments"))


def interventions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each flagged student's case with its latest decision and return the stored records."""
    store = _create_linked_store(spark, data_dir, output_dir)
    interventions_df = store.record_interventions(
        read_table(spark, data_dir, "adviser_decisions")
    )
    return interventions_df.drop("decision_id", "decisions")


def followups_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each follow-up, append it to the follow-up log and return the stored log."""
    store = _create_linked_store(spark, data_dir, output_dir)
    store.log_followups(read_table(spark, data_dir, "followups"))
    return store.followups.read().drop("risk_level")


def case_cycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the watchlist, interventions and follow-ups in order and return each case's status."""
    store = _create_seeded_store(spark, data_dir, output_dir)
    return store.run_cycle(
        read_table(spark, data_dir, "assessments"),
        read_table(spark, data_dir, "adviser_decisions"),
        read_table(spark, data_dir, "followups"),
    )


def watchlist_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    levels: Sequence[str] = URGENT_LEVELS,
    programme: str | None = None,
) -> DataFrame:
    """Return cases at the given risk levels in review order and write their counts as metadata."""
    filtered_df = cases.filter_cases(
        read_table(spark, data_dir, "live_cases"), levels, programme
    )
    with new_run(spark, output_dir or new_scratch_path(spark, "review-queue")) as run:
        run.write_metadata(
            cases.count_cases_by_level(filtered_df, levels).first().asDict()
        )
    queue_df = cases.review_queue(
        filtered_df, compute_cohort_boundaries(read_table(spark, data_dir, "graduates"))
    )
    return queue_df.select(
        "student_id",
        "position",
        "programme",
        "risk_level",
        PROBABILITY,
        "intervention_priority",
        "recommended_action",
    )


def watchlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases at each warning level, overall and per programme in sorted order."""
    return cases.summarise_by_programme(read_table(spark, data_dir, "live_cases"))


def student_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assessed student's first screening record with a watchlist membership flag."""
    assessments_df = read_assessments(
        spark, data_dir, "student_id", "programme", PROBABILITY
    )
    return cases.get_first_assessments(
        assessments_df, read_table(spark, data_dir, "live_cases")
    )


def student_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each watchlist case as a record card of labelled fields."""
    card_fields = {
        "programme": F.col("programme"),
        **{name: fixed_point(F.col(name)) for name in (*GPA_COLUMNS, PREDICTED_CGPA)},
        PROBABILITY: percentage(F.col(PROBABILITY)),
        "gpa_change": signed_fixed_point(gpa.gpa_change()),
    }
    return build_record_cards(
        read_table(spark, data_dir, "live_cases"), "student_id", card_fields
    )


def intervention_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each flagged student's current intervention as a record card."""
    decisions_df = cases.get_latest_decisions(
        read_table(spark, data_dir, "adviser_decisions")
    )
    interventions_df = cases.build_intervention_records(
        decisions_df, read_table(spark, data_dir, "live_cases")
    )
    card_fields = {
        **{
            name: F.col(name) for name in ("student_name", "programme", "warning_level")
        },
        PROBABILITY: percentage(F.col(PROBABILITY)),
        PREDICTED_CGPA: fixed_point(F.col(PREDICTED_CGPA)),
        **{
            name: F.col(name)
            for name in ("intervention_priority", *cases.DECISION_FIELDS)
        },
    }
    return build_record_cards(interventions_df, "student_id", card_fields)


def gpa_trajectory_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each case's latest GPA with the cohort boundaries and report its trend."""
    boundaries = compute_cohort_boundaries(read_table(spark, data_dir, "graduates"))
    return compute_trajectory_evidence(
        read_table(spark, data_dir, "live_cases"), "student_id", boundaries
    )


def verify_saved_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many flagged students from each screening batch are in the stored watchlist."""
    flagged_df = cases.filter_flagged_assessments(
        read_table(spark, data_dir, "assessments")
    )
    return cases.verify_saved(
        flagged_df, read_table(spark, data_dir, "live_cases"), by=["batch_id"]
    )


def recovered_watchlist_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students still on the watchlist whose latest assessment is low risk."""
    return cases.find_recovered_cases(
        read_table(spark, data_dir, "live_cases"),
        read_table(spark, data_dir, "assessments"),
    )


def followup_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline GPA used to measure each advised student's progress."""
    return cases.compute_baseline_gpas(
        read_table(spark, data_dir, "adviser_decisions"),
        read_table(spark, data_dir, "live_cases"),
    )


def intervention_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise flagged students awaiting a decision or follow-up, by programme and risk level."""
    return cases.summarise_backlog(
        read_table(spark, data_dir, "live_cases"),
        read_table(spark, data_dir, "adviser_decisions"),
        read_table(spark, data_dir, "followups"),
    )


def intervention_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise observed GPA progress by intervention type."""
    evaluated_df = cases.evaluate_followups(
        read_table(spark, data_dir, "followups"),
        read_table(spark, data_dir, "live_cases"),
    )
    return cases.outcomes_by_intervention(evaluated_df)


def decisions_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export deduplicated decisions and their free-text notes to CSV, then read them back."""
    decisions_df = (
        read_table(spark, data_dir, "adviser_decisions").drop("decided_at").distinct()
    )
    with new_run(
        spark, output_dir or new_scratch_path(spark, "decisions-export")
    ) as run:
        run.write_csv("decisions", decisions_df)
    return run.csv("decisions", decisions_df.schema)
