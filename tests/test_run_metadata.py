"""Test run metadata parsing. All JSON documents, including the malformed ones, are synthetic."""

from datetime import datetime

from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.sources import run_metadata
from tests.support import assert_same_rows


def runs(spark, *documents):
    rows = [
        (run_id, "U", datetime(2024, 1, 1), document)
        for run_id, document in enumerate(documents)
    ]
    schema = "run_id bigint, institution string, finished_at timestamp_ntz, results_json string"
    return create_literal_df(spark, rows, schema)


def test_only_single_complete_json_object_is_readable(spark):
    malformed = [
        "",
        "[{}]",
        "7",
        "null",
        '{"a": 1',
        "{} {}",
        "{}}",
        '{}, "b": 1',
        "{'a': 1}",
    ]
    malformed += ['{"records":1},2] junk', "{},0]"]
    unreadable_df = run_metadata.unreadable_runs(runs(spark, None, *malformed, " {}\n"))
    expected = enumerate(["MISSING"] + ["MALFORMED"] * len(malformed))
    assert_same_rows(unreadable_df.select("run_id", "reason"), expected)


def test_duplicate_json_key_uses_last_value(spark):
    settings_df = run_metadata.get_current_settings(
        runs(spark, '{"records": 1, "records": 2}')
    )
    assert settings_df.first().records == 2


def test_missing_settings_are_not_filled_from_older_runs(spark):
    older_json = '{"median_cgpa": 3.5, "records": 9}'
    runs_df = runs(spark, older_json, '{"records": null, "features": ["b", "a"]}', "{")
    expected = ("U", 1, 0, 0.0, 0.0, 0.0, 0.5, ["b", "a"], "N/A", "N/A")
    assert_same_rows(run_metadata.get_current_settings(runs_df), [expected])


def test_compare_models_handles_arbitrary_model_names_and_layouts(spark):
    document = """{
        "selected_classifier": "a.b [c]",
        "classification_results": {"a.b [c]": {"cv_f1_mean": 1, "f1": 0.5}, "old": null},
        "regression_results": {"a.b [c]": {"cv_f1_mean": 0.9, "test_r2": -1e-3}}
    }"""
    report_df = run_metadata.compare_models(
        runs(spark, document, '{"regression_results": [1]}')
    )
    assert_same_rows(
        report_df.select("task", "model", "selected", "cv_score", "f1", "test_r2"),
        [
            ("classifier", "a.b [c]", True, 1.0, None, None),
            ("classifier", "old", False, None, None, None),
            ("regressor", "a.b [c]", False, None, None, -0.001),
        ],
    )
