"""Tests for unlimited-depth forests on binned synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from cohortwatch.learning import deep_forest, ensembles, fitting
from cohortwatch.learning.bundle import ModelBundle
from cohortwatch.learning.families import Forest
from cohortwatch.learning.fitting import add_model_scores
from tests.support import assert_same_rows, rmse, collect_tuples
from tests.test_binned_forest import (
    CLASS,
    NUMBER,
    build_large_training_set,
    create_synthetic_df,
    predict_scores,
)


@pytest.fixture(scope="module")
def data(spark):
    return build_large_training_set(create_synthetic_df(spark, 3_001, teams=20))


@pytest.mark.parametrize(("target", "rows_per_branch"), [(NUMBER, 5_000), (CLASS, 700)])
def test_subtree_training_matches_level_wise_training(
    data, target, rows_per_branch, monkeypatch
):
    params = Forest(3, max_depth=9, min_leaf=2, max_features="all", balanced=True)
    expected = data.fit(target, params)
    monkeypatch.setattr(fitting, "DEEPEST_BINNED_TREE", 1)
    monkeypatch.setattr(deep_forest, "_MOST_ROWS_PER_BRANCH", rows_per_branch)
    actual = data.fit(target, params)
    assert (actual.parts[0].branches.count() > 3) == (rows_per_branch < data.size)
    np.testing.assert_array_equal(
        predict_scores(actual, data), predict_scores(expected, data)
    )
    np.testing.assert_allclose(actual.importances(), expected.importances())


def test_subtree_splits_only_on_sampled_features(data, monkeypatch):
    monkeypatch.setattr(fitting, "DEEPEST_BINNED_TREE", 0)
    stumps = data.fit(NUMBER, Forest(200, max_depth=1, max_features="0.25"))
    assert stumps.importances()[0] == pytest.approx(0.25, abs=0.1)


def test_unlimited_depth_forest_is_stored_without_collecting(
    spark, data, output_dir, monkeypatch
):
    monkeypatch.setattr(ensembles.RandomForestRegressor, "fit", None)
    monkeypatch.setattr(deep_forest, "_MOST_ROWS_PER_BRANCH", 2_000)
    monkeypatch.setattr(deep_forest, "_MOST_DRAWS_PER_WAVE", 100_000)
    model = data.fit(NUMBER, Forest(55, max_features="0.7"))
    assert max(len(top_tree.cell) for top_tree in model.parts[0].trees) < 20
    scores = add_model_scores(
        data.encoded, {"all": model, "start": model.first_trees(50)}
    )
    scores = scores.select("outcome", "all", "start").toPandas()
    assert rmse(scores.outcome, scores["all"]) < 0.12 and not scores["all"].equals(
        scores.start
    )
    smaller_model = data.fit(NUMBER, replace(model.settings, trees=50))
    np.testing.assert_array_equal(scores.start, predict_scores(smaller_model, data))

    bundle = ModelBundle(data.encoder, {"y": model})
    df = create_synthetic_df(spark, 500, teams=50)
    bundle.save(spark, output_dir)
    reloaded = ModelBundle.load(spark, output_dir, ["y"])
    assert_same_rows(reloaded.score(df, y="y"), collect_tuples(bundle.score(df, y="y")))


def test_scoring_fails_on_missing_subtrees(spark, data, output_dir):
    model = data.fit(NUMBER, Forest(2))
    trees = model.parts[0]
    replace(trees, branches=trees.branches.where("tree = 0")).save(spark, output_dir)
    incomplete_model = replace(
        model, parts=(deep_forest.DeepTrees.load(spark, output_dir),)
    )
    with pytest.raises(Exception, match="branches are missing"):
        predict_scores(incomplete_model, data)
