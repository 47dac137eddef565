"""Compare large-table logistic regression with MLlib on synthetic data small enough for both."""

import numpy as np
import pytest

from cohortwatch.learning import fitting
from cohortwatch.learning.bundle import ModelBundle
from cohortwatch.learning.families import Logistic
from cohortwatch.learning.fitting import ConvergenceWarning, build_training_set
from tests.test_binned_boosting import count_tasks_per_job
from tests.test_binned_forest import (
    CLASS,
    FEATURES,
    build_large_training_set,
    create_synthetic_df,
)


@pytest.fixture(scope="module")
def both(spark):
    df = create_synthetic_df(spark, 3_001, teams=20)
    return build_training_set(df, FEATURES, ["id"], [CLASS]), build_large_training_set(
        df
    )


@pytest.mark.parametrize("balanced", [True, False])
def test_newton_solver_matches_mllib_within_twelve_passes(spark, both, balanced):
    (small_data, large_data), params = both, Logistic(
        c=0.5, balanced=balanced, tolerance=1e-13
    )
    actual, tasks_per_job = count_tasks_per_job(
        spark, lambda: large_data.fit(CLASS, params)
    )
    assert 0 < len(tasks_per_job) <= 12
    models = {"found": actual, "expected": small_data.fit(CLASS, params)}
    test_df = create_synthetic_df(spark, 500, teams=40)
    scored_pdf = (
        ModelBundle(small_data.encoder, models)
        .score(test_df, found="p", expected="q")
        .toPandas()
    )
    np.testing.assert_allclose(scored_pdf.p, scored_pdf.q, atol=1e-5)
    np.testing.assert_allclose(
        actual.importances(), models["expected"].importances(), atol=1e-4
    )


def test_warns_when_max_iterations_reached(both):
    with pytest.warns(ConvergenceWarning):
        both[1].fit(CLASS, Logistic(max_iterations=2))


def test_falls_back_to_mllib_for_wide_feature_vectors(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MOST_NEWTON_SLOTS", 10)
    wide_data = build_large_training_set(create_synthetic_df(spark, 500, teams=20))
    assert not wide_data.fit(CLASS, Logistic(tolerance=1e-2)).is_linear
