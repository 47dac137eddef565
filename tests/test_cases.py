"""Tests for case workflow restarts, side outputs and parameters."""

import pytest
from pyspark.sql import functions as F

from cohortwatch.errors import StoreError
from cohortwatch.jobs.case_management import CaseStore
from cohortwatch.operators import cases
from cohortwatch.plans.cases import queries
from cohortwatch.sources.outputs import get_latest_run
from cohortwatch.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    load,
    collect_tuples,
)


def test_case_cycle_is_idempotent_after_running_each_stage(
    spark, sample_dir, output_dir
):
    store = CaseStore(spark, output_dir)
    store.seed_watchlist(read_table(spark, sample_dir, "live_cases"))
    store.update_watchlist(read_table(spark, sample_dir, "assessments"))
    store.record_interventions(read_table(spark, sample_dir, "adviser_decisions"))
    store.log_followups(read_table(spark, sample_dir, "followups"))
    tables = (
        store.watchlist,
        store.interventions,
        store.followups,
        store.unmatched_decisions,
    )
    snapshots = [collect_tuples(table.read()) for table in tables]

    result_df = queries.case_cycle(spark, sample_dir, output_dir)
    assert_matches_sql(result_df, queries.case_cycle, sample_dir)
    for table, snapshot in zip(tables, snapshots, strict=True):
        assert_same_rows(table.read(), snapshot)


def test_lost_upsert_fails_verification(spark, sample_dir, output_dir, monkeypatch):
    store = CaseStore(spark, output_dir)
    monkeypatch.setattr(store.watchlist, "upsert", lambda df: None)
    with pytest.raises(StoreError, match="holds 0 of"):
        store.update_watchlist(read_table(spark, sample_dir, "assessments"))


def test_quarantines_unmatched_decisions_and_exports_records(
    spark, sample_dir, output_dir
):
    records_df = queries.interventions_upsert(spark, sample_dir, output_dir)
    unmatched_sql = """
        SELECT DISTINCT * FROM adviser_decisions ANTI JOIN (
            FROM live_cases WHERE risk_level IN ('MODERATE', 'HIGH', 'CRITICAL')
        ) USING (student_id)
    """
    expected = connect(sample_dir).execute(unmatched_sql).fetchall()
    assert expected
    assert_same_rows(CaseStore(spark, output_dir).unmatched_decisions.read(), expected)

    exported_df = get_latest_run(spark, f"{output_dir}/exports").csv(
        "interventions", records_df.schema
    )
    assert_same_rows(exported_df, collect_tuples(records_df.replace("", None)))


def test_followups_use_default_previous_gpa_without_watchlist(
    spark, sample_dir, tmp_path
):
    followups_df = read_table(spark, sample_dir, "followups").filter(
        F.col("previous_gpa").isNull()
    )
    followups_df.write.parquet(str(tmp_path / "followups.parquet"))
    log_df = queries.followups_append(spark, str(tmp_path))
    assert_same_rows(log_df.select("previous_gpa").distinct(), [(1.8,)])


def test_records_use_defaults_for_missing_watchlist_columns(spark, sample_dir):
    watchlist_df = read_table(spark, sample_dir, "live_cases").drop(
        "student_name", "programme"
    )
    decisions_df = cases.get_latest_decisions(
        read_table(spark, sample_dir, "adviser_decisions")
    )
    records_df = cases.build_intervention_records(decisions_df, watchlist_df)
    defaults_df = records_df.select("student_name", "programme").distinct()
    assert_same_rows(defaults_df, [("Not provided", "N/A")])


def test_review_queue_filters_by_risk_level_and_programme(
    spark, larger_dir, output_dir
):
    moderate_pdf = load(larger_dir, "live_cases").query("risk_level == 'MODERATE'")
    programme = moderate_pdf.programme.mode()[0]
    total = int((moderate_pdf.programme == programme).sum())
    queue_df = queries.watchlist_review_queue(
        spark, larger_dir, output_dir, ["MODERATE"], programme
    )
    assert sorted(row.position for row in queue_df.collect()) == list(
        range(1, total + 1)
    )
    assert get_latest_run(spark, output_dir).metadata() == {
        "total": total,
        "moderate": total,
    }


def test_review_queue_is_empty_without_risk_levels(spark, sample_dir):
    assert queries.watchlist_review_queue(spark, sample_dir, levels=[]).isEmpty()
