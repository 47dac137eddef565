"""Test model queries against exact solutions, and against simple baselines on holdout rows.

Each test runs with small ensembles, and with the query's defaults under the ``slow`` marker.
"""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from cohortwatch.jobs.course_analysis import analyse_course
from cohortwatch.learning.families import Boosting, Forest, Logistic, grid
from cohortwatch.learning.presets import Candidates, SearchPreset
from cohortwatch.plans.models import queries
from cohortwatch.schemas import GPA_COLUMNS, PREDICTED_CGPA, PROBABILITY
from cohortwatch.sources.outputs import get_latest_run
from cohortwatch.sources.run_metadata import compare_models
from tests.support import (
    assert_same_rows,
    fit_balanced_logistic,
    load,
    pairwise_auc,
    rmse,
    standardise,
    collect_tuples,
)

GPA_COLUMN_NAMES = list(GPA_COLUMNS)
FOREST = Forest(trees=15, max_depth=7, min_leaf=3, max_features="all", balanced=True)
BOOSTING = Boosting(trees=8, learning_rate=0.5)
STUMPS = grid(Boosting, trees=[2, 4], max_depth=[1])
SMALL_COMPARISON = Candidates(
    (Logistic(balanced=False), FOREST, BOOSTING), (FOREST, BOOSTING)
)
SMALL_SEARCH = SearchPreset(
    (Logistic(tolerance=1e-4), *STUMPS), (FOREST, *STUMPS), folds=2
)


def sizes(**small_options):
    """Parametrize a test with the given ``options``, plus a slow case with the query's defaults."""
    full_case = pytest.param({}, marks=pytest.mark.slow, id="full")
    return pytest.mark.parametrize(
        "options", [pytest.param(small_options, id="small"), full_case]
    )


@pytest.fixture(scope="module")
def graduates(larger_dir):
    rows = load(larger_dir, "graduates").set_index("record_id").sort_index()
    low_labels = (rows.final_cgpa <= rows.final_cgpa.quantile(0.25)).astype(int)
    return rows.assign(mean_gpa=rows[GPA_COLUMN_NAMES].mean(axis=1), low=low_labels)


@pytest.fixture(scope="module")
def pupils(larger_dir):
    return load(larger_dir, "course_records").set_index("record_id").sort_index()


def join_source_columns(result_df, source_pdf):
    """Convert a query result to pandas and join the remaining source columns on ``record_id``."""
    rows = (
        result_df.toPandas().set_index("record_id", verify_integrity=True).sort_index()
    )
    return rows.join(source_pdf[source_pdf.columns.difference(rows.columns)])


def held_out(rows, label_col, predictor_col):
    assert (rows.split == "test").sum() == math.ceil(rows[label_col].count() / 5)
    assert ((rows.split == "unlabelled") == rows[label_col].isna()).all()
    return rows[rows.split == "test"].dropna(subset=predictor_col)


def compute_reference_probabilities(train_pdf, scoring_pdf):
    programme_mode = train_pdf.programme.mode()[0]

    def build_features(rows):
        programmes = pd.Categorical(
            rows.programme.fillna(programme_mode), train_pdf.programme.dropna().unique()
        )
        return np.column_stack(
            [standardise(train_pdf[GPA_COLUMN_NAMES], rows), pd.get_dummies(programmes)]
        )

    intercept, *coefficients = fit_balanced_logistic(
        build_features(train_pdf), train_pdf.low.to_numpy()
    )
    return 1 / (1 + np.exp(-intercept - build_features(scoring_pdf) @ coefficients))


def find_best_threshold(labels, scores):
    def f1(threshold):
        flagged_labels = labels.to_numpy()[scores.to_numpy() >= threshold]
        precision = flagged_labels.mean()
        recall = flagged_labels.sum() / labels.sum()
        return 2 * precision * recall / (precision + recall + 1e-12)

    return max(sorted(scores), key=f1)


def compute_confusion_counts(labels, predictions):
    return np.bincount(2 * labels + predictions, minlength=4).tolist()


def assert_comparable_to_mean_gpa_baseline(rows, probability_col, prediction_col):
    assert (
        rows[probability_col].between(0, 1).all() and rows[prediction_col].notna().all()
    )
    complete_rows = rows.dropna(subset=["mean_gpa", "final_cgpa"])
    baseline = pairwise_auc(complete_rows.low, -complete_rows.mean_gpa)
    assert (
        pairwise_auc(complete_rows.low, complete_rows[probability_col])
        >= baseline - 0.03
    )
    baseline = rmse(complete_rows.final_cgpa, complete_rows.mean_gpa)
    assert (
        rmse(complete_rows.final_cgpa, complete_rows[prediction_col]) <= 1.25 * baseline
    )


def test_logistic_regression_matches_reference_solution(spark, larger_dir, graduates):
    labelled = graduates.dropna(subset="final_cgpa")
    rows = join_source_columns(queries.fit_logistic(spark, larger_dir), graduates)
    assert (rows.low_performance == labelled.low).all()
    np.testing.assert_allclose(
        rows.probability, compute_reference_probabilities(labelled, labelled), atol=1e-5
    )


def check_trials(trials, fold_scores_col, best_agg):
    np.testing.assert_allclose(trials.cv_mean, trials[fold_scores_col].map(np.mean))
    np.testing.assert_allclose(trials.cv_std, trials[fold_scores_col].map(np.std))
    best_trials = trials[trials.best_in_family].set_index(
        "family", verify_integrity=True
    )
    assert (
        best_trials.cv_mean.to_dict()
        == trials.groupby("family").cv_mean.agg(best_agg).to_dict()
    )
    assert trials.cv_mean[trials.selected].tolist() == [trials.cv_mean.agg(best_agg)]


def test_per_institution_models_match_reference_solution(
    spark, larger_dir, graduates, output_dir
):
    result_df = queries.retrain_per_institution(spark, larger_dir, output_dir)
    models = result_df.toPandas().set_index("institution")
    untrainable = dict(
        collect_tuples(get_latest_run(spark, output_dir).table("untrainable"))
    )
    assert len(models) + len(untrainable) == graduates.institution.nunique()

    for institution, rows in graduates.groupby("institution"):
        rows = rows.dropna(subset="final_cgpa")
        if rows.mean_gpa.isna().all():
            assert untrainable[institution] == ("NO_GPA" if len(rows) else "NO_TARGET")
            continue
        q25 = rows.final_cgpa.quantile(0.25)
        features = standardise(rows[GPA_COLUMN_NAMES], rows)
        beta = fit_balanced_logistic(
            features.to_numpy(), (rows.final_cgpa <= q25).to_numpy(int)
        )
        coefficients = pd.Series(beta[1:], features.columns).reindex(GPA_COLUMN_NAMES)
        expected = [len(rows), q25, beta[0], *coefficients]
        np.testing.assert_allclose(models.loc[institution], expected, atol=1e-8)


@sizes(preset=SMALL_SEARCH)
def test_workbook_job_resumes_after_interruption(
    spark, larger_dir, output_dir, monkeypatch, options
):
    def interrupt(*_, **__):
        raise InterruptedError("made-up stop")

    def run_with_failing_stages(*stages):
        with monkeypatch.context() as patch:
            for stage in stages:
                patch.setattr(f"cohortwatch.jobs.workbook_training.{stage}", interrupt)
            return queries.train_gpa_from_workbooks(
                spark, larger_dir, output_dir, **options
            )

    with pytest.raises(InterruptedError):
        run_with_failing_stages("train_gpa")
    resumed_df = run_with_failing_stages("extract_workbooks", "load_history")
    assert_same_rows(
        run_with_failing_stages("extract_workbooks", "load_history", "train_gpa"),
        collect_tuples(resumed_df),
    )

    rows = resumed_df.toPandas()
    assert (
        len(rows)
        == get_latest_run(spark, f"{output_dir}/history").table("history").count()
    )
    assert pairwise_auc(rows.low_performance, rows[PROBABILITY]) > 0.9
    assert rmse(rows.final_cgpa, rows[PREDICTED_CGPA]) < 0.5 * rows.final_cgpa.std()
