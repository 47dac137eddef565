"""Tests for screening jobs, input validation and the CLI. All student records are synthetic."""

import gzip
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortwatch import cli
from cohortwatch.errors import MissingColumnsError
from cohortwatch.jobs.case_management import CaseStore
from cohortwatch.jobs.course_analysis import analyse_course
from cohortwatch.learning.presets import SearchPreset
from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.plans import get_query_catalogue
from cohortwatch.plans.cases.queries import case_cycle
from cohortwatch.plans.uploads.queries import upload_assign_ids, upload_quality_gate
from cohortwatch.schemas import PROBABILITY
from cohortwatch.sources.outputs import get_latest_run
from cohortwatch.sources.tables import read_table, table_path
from tests.support import assert_matches_sql, connect, load


def test_replaying_assessments_does_not_overwrite_later_screening(spark, output_dir):
    def upsert_and_get_risk_level(assessment_id):
        rows = [(assessment_id, "S1", 0.4)]
        schema = f"assessment_id bigint, student_id string, {PROBABILITY} double"
        return (
            store.update_watchlist(create_literal_df(spark, rows, schema))
            .first()
            .risk_level
        )

    store = CaseStore(spark, output_dir)
    assert upsert_and_get_risk_level(5) == "MODERATE"
    schema = "row_id bigint, student_id string, risk_level string"
    store.add_screened(
        create_literal_df(spark, [(1, "S1", "CRITICAL")], schema), last_by="row_id"
    )
    assert [upsert_and_get_risk_level(5), upsert_and_get_risk_level(6)] == [
        "CRITICAL",
        "MODERATE",
    ]


@pytest.mark.parametrize("job", [analyse_course])
def test_course_jobs_report_missing_columns(spark, sample_dir, output_dir, job):
    records_df = read_table(spark, sample_dir, "course_records").drop(
        "studytime", "absences"
    )
    with pytest.raises(MissingColumnsError, match="studytime, absences"):
        job(records_df, output_dir)


def run_command(name, /, **options) -> int:
    arguments = [
        f"--{option.replace('_', '-')}={value}" for option, value in options.items()
    ]
    return cli.main([name, *arguments])


def test_batch_cycle_is_noop_after_streaming_commands(spark, sample_dir, output_dir):
    log_paths = {
        "assessments": table_path(sample_dir, "assessments"),
        "decisions": table_path(sample_dir, "adviser_decisions"),
        "followups": table_path(sample_dir, "followups"),
    }
    assessments, decisions, followups = log_paths.values()
    seed_path = table_path(sample_dir, "live_cases")
    run_command(
        "follow-assessments",
        assessments=assessments,
        seed_cases=seed_path,
        output=output_dir,
    )
    run_command(
        "follow-advisers", decisions=decisions, followups=followups, output=output_dir
    )
    assert run_command("case-cycle", **log_paths, output=output_dir) == 0
    status_df = get_latest_run(spark, f"{output_dir}/status").table("status")
    assert_matches_sql(status_df, case_cycle, sample_dir)


def test_query_command_saves_result_or_reports_error(
    spark, sample_dir, output_dir, capsys
):
    assert (
        run_command("query", name="student_cards", data=sample_dir, output=output_dir)
        == 0
    )
    assert not get_latest_run(spark, output_dir).table("student_cards").isEmpty()
    assert run_command("query", name="unknown", data=sample_dir, output=output_dir) == 1
    assert "no query unknown" in capsys.readouterr().err


def test_readme_lists_every_query():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in get_query_catalogue() if f"`{name}`" not in readme] == []
