"""Tests comparing binned gradient boosting with MLlib, on synthetic data small enough for both."""

import uuid

import numpy as np
import pytest

from cohortwatch.learning import binned_boosting
from cohortwatch.learning.families import Boosting
from cohortwatch.learning.fitting import build_training_set
from tests.test_binned_forest import (
    CLASS,
    FEATURES,
    NUMBER,
    build_large_training_set,
    create_synthetic_df,
    predict_scores,
)


@pytest.fixture(scope="module")
def both(spark):
    df = create_synthetic_df(spark, 3_001)
    return build_training_set(
        df, FEATURES, ["id"], [CLASS, NUMBER]
    ), build_large_training_set(df)


@pytest.mark.parametrize("target", [CLASS, NUMBER])
def test_binned_boosting_matches_mllib(both, target, monkeypatch):
    monkeypatch.setattr(binned_boosting, "_STAGES_PER_CHECKPOINT", 6)
    (mllib_data, binned_data), params = both, Boosting(trees=8, min_leaf=5)
    expected = mllib_data.fit(target, params)
    actual = binned_data.fit(target, params)
    assert actual.is_binned and not expected.is_binned
    np.testing.assert_allclose(
        predict_scores(actual, binned_data),
        predict_scores(expected, mllib_data),
        atol=1e-8,
    )
    np.testing.assert_allclose(
        predict_scores(actual.first_trees(2), binned_data),
        predict_scores(expected.first_trees(2), mllib_data),
        atol=1e-8,
    )
    np.testing.assert_allclose(actual.importances(), expected.importances(), atol=1e-8)
    assert binned_data.smallest_leaf(actual) == mllib_data.smallest_leaf(expected)


def count_tasks_per_job(spark, action):
    """Run the action and return its result and the final-stage task count of each of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return result, [tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs]


def test_small_blocks_are_coalesced_into_one_task(spark, both):
    _, binned_data = both
    assert binned_data.large.binned().blocks.getNumPartitions() == 6
    _, task_counts = count_tasks_per_job(
        spark, lambda: binned_data.fit(NUMBER, Boosting(trees=4, max_depth=2))
    )
    assert task_counts == [1] * 8


def test_joint_training_shares_passes_and_matches_separate_training(spark, both):
    _, binned_data = both
    param_sets = [
        Boosting(5, max_depth=2),
        Boosting(4, 0.5, max_depth=1),
        Boosting(2, max_depth=2),
    ]
    separate_models = [binned_data.fit(CLASS, params) for params in param_sets]
    joint_models, task_counts = count_tasks_per_job(
        spark, lambda: binned_data.boost_together(CLASS, param_sets)
    )
    assert len(task_counts) == 5 * 2
    for actual, expected in zip(joint_models, separate_models, strict=True):
        np.testing.assert_array_equal(
            predict_scores(actual, binned_data), predict_scores(expected, binned_data)
        )


@pytest.mark.parametrize("target", [CLASS, NUMBER])
def test_speculative_splits_reduce_passes_without_changing_trees(
    spark, target, monkeypatch
):
    binned_data = build_large_training_set(create_synthetic_df(spark, 40_000, teams=5))
    params = Boosting(trees=10)
    binned_data.large.binned()
    model, task_counts = count_tasks_per_job(
        spark, lambda: binned_data.fit(target, params)
    )
    assert len(task_counts) <= 24
    monkeypatch.setattr(binned_boosting, "_MOST_GUESSES", 0)
    np.testing.assert_equal(
        model.parts[0].trees, binned_data.fit(target, params).parts[0].trees
    )
