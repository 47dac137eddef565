"""Tests for model fitting, search presets and persistence on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwatch.errors import MissingArtifactError, UntrainableDataError
from cohortwatch.learning import presets
from cohortwatch.learning.bundle import ModelBundle
from cohortwatch.learning.families import (
    CLASSIFIER,
    REGRESSOR,
    Boosting,
    Forest,
    Logistic,
    Target,
)
from cohortwatch.learning.fitting import (
    ConvergenceWarning,
    add_model_scores,
    build_training_set,
)
from cohortwatch.learning.grouped_logistic import fit_per_group
from cohortwatch.operators.sampling import with_folds
from cohortwatch.schemas import Features
from tests.support import assert_same_rows, fit_balanced_logistic, collect_tuples

FEATURES = Features(("signal", "noise"), ("team",))
CLASS = Target("label", CLASSIFIER)
NUMBER = Target("outcome", REGRESSOR)
SMALL_FOREST = Forest(trees=5, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(600).selectExpr(
        "id",
        "IF(id % 40 = 0, NULL, sin(id)) AS signal",
        "cos(id * id) AS noise",
        "IF(id % 9 = 0, NULL, concat('t', id % 4)) AS team",
        "sin(id) + sin(id * 77) / 5 AS outcome",
        "IF(sin(id) + sin(id * 77) / 5 > 0.6, 1, 0) AS label",
    )


@pytest.fixture(scope="module")
def data(rows):
    return build_training_set(rows, FEATURES, ["id"], [CLASS, NUMBER])


def predict_scores(model, data):
    return add_model_scores(data.encoded, {"score": model}).toPandas().score.to_numpy()


@pytest.mark.parametrize("target", [CLASS, NUMBER])
@pytest.mark.parametrize(
    ("larger", "trees"),
    [(Boosting(trees=5, max_depth=3), 3), (Forest(60, max_depth=2), 50)],
)
def test_truncated_ensemble_matches_smaller_ensemble(data, target, larger, trees):
    full = data.fit(target, larger)
    smaller = data.fit(target, replace(larger, trees=trees))
    np.testing.assert_allclose(
        predict_scores(full.first_trees(trees), data), predict_scores(smaller, data)
    )
    assert not np.allclose(predict_scores(full, data), predict_scores(smaller, data))
    assert (
        full.importances().sum() == pytest.approx(1)
        and full.importances().argmax() == 0
    )


@pytest.mark.parametrize(
    "settings", [Forest(5, max_depth=3, max_features="all"), Boosting(4)]
)
def test_slot_pairing_preserves_tree_predictions(rows, settings):
    teams_df = rows.selectExpr(
        "id", "signal", "noise", "concat('t', id % 7) AS team", "outcome"
    )
    teams_df = teams_df.withColumn("outcome", F.expr("outcome + pow(id % 7, 2) / 9"))
    unpaired = build_training_set(teams_df, FEATURES, ["id"], [NUMBER])
    paired = build_training_set(teams_df, FEATURES, ["id"], [NUMBER], paired=True)
    model = paired.fit(NUMBER, settings)
    assert model.parts[0].numFeatures == 6
    np.testing.assert_allclose(
        predict_scores(model, paired),
        predict_scores(unpaired.fit(NUMBER, settings), unpaired),
    )


def test_forest_cannot_be_truncated_mid_block(data):
    with pytest.raises(ValueError, match="not the start"):
        data.fit(NUMBER, SMALL_FOREST).first_trees(2)


def test_balancing_gives_classes_equal_weight(data):
    no_split_params = replace(SMALL_FOREST, min_leaf=1000, trees=20)
    unweighted_scores = predict_scores(data.fit(CLASS, no_split_params), data)
    balanced_scores = predict_scores(
        data.fit(CLASS, replace(no_split_params, balanced=True)), data
    )
    assert unweighted_scores == pytest.approx(
        data.labels[CLASS].positives / data.size, abs=0.02
    )
    assert balanced_scores == pytest.approx(0.5, abs=0.02)


def test_min_leaf_is_respected_on_large_input(spark):
    large_df = spark.range(17_000).selectExpr(
        "id",
        *("sin(id) AS a", "cos(id * id) AS b", "sin(id * id * 3) AS c"),
        "sin(id * 77) AS outcome",
    )
    model_specs = {
        leaf: (NUMBER, Forest(1, min_leaf=leaf, max_features="all")) for leaf in (1, 2)
    }
    models = ModelBundle.fit(
        large_df, Features(("a", "b", "c")), ["id"], model_specs
    ).models
    assert [model.settings.min_leaf for model in models.values()] == [1, 2]
    assert models[1].parts[0].totalNumNodes > 1.2 * models[2].parts[0].totalNumNodes


def test_warns_when_max_iterations_reached(data):
    with pytest.warns(ConvergenceWarning):
        data.fit(CLASS, Logistic(max_iterations=2))


@pytest.mark.parametrize(
    ("condition", "message"),
    [("label = 0", "has label = 1"), ("false", "no labelled rows")],
)
def test_fit_requires_both_classes(rows, condition, message):
    with pytest.raises(UntrainableDataError, match=message):
        ModelBundle.fit(
            rows.where(condition), FEATURES, ["id"], {"model": (CLASS, Logistic())}
        )


def test_model_is_unchanged_by_repartitioning_and_reloading(spark, rows, output_dir):
    model_specs = {
        CLASSIFIER: (CLASS, Boosting(3)),
        REGRESSOR: (NUMBER, Forest(55, max_depth=3)),
    }

    def score(bundle):
        return bundle.score(rows, classifier="p", regressor="y").select("id", "p", "y")

    ModelBundle.fit(rows.repartition(5), FEATURES, ["id"], model_specs).save(
        spark, output_dir
    )
    fitted = ModelBundle.fit(rows, FEATURES, ["id"], model_specs)
    reloaded = ModelBundle.load(spark, output_dir)
    assert_same_rows(score(reloaded), collect_tuples(score(fitted)))
    assert_same_rows(
        reloaded.top_features(spark, 2), collect_tuples(fitted.top_features(spark, 2))
    )
    with pytest.raises(MissingArtifactError, match=": ranker$"):
        ModelBundle.load(spark, output_dir, [CLASSIFIER, "ranker"])


def test_preset_sizes():
    sizes = [
        (p.folds, len(p.classifiers), len(p.regressors))
        for p in (presets.FULL_PRESET, presets.FAST_PRESET)
    ]
    assert sizes == [(5, 59, 135), (3, 19, 32)]


def test_grouped_models_converge_on_sharded_and_separable_groups(spark):
    rows = spark.range(1200).selectExpr(
        "id",
        "CASE WHEN id < 900 THEN 'hot' WHEN id < 1100 THEN 'separable'"
        " WHEN id < 1102 THEN 'pair' ELSE 'uniform' END AS team",
        "sin(id) * IF(id % 97 = 0, 40, 2) AS a",
        "cos(id * 3) AS b",
        "IF(id < 900, 900, 100) AS records",
    )
    label_sql = """
        CASE team WHEN 'hot' THEN a + sin(id * 77) > 1 WHEN 'separable' THEN b > 0.9
            WHEN 'pair' THEN id = 1100 ELSE true END
    """
    rows = rows.withColumn("label", F.expr(label_sql).cast("int"))
    models = fit_per_group(
        rows, "team", ["id"], ["a", "b"], "label", rows_per_shard=100
    ).collect()

    assert sorted(model.team for model in models) == ["hot", "pair", "separable"]
    team_groups = rows.toPandas().groupby("team")
    for model in models:
        team_pdf = team_groups.get_group(model.team)
        expected = fit_balanced_logistic(
            team_pdf[["a", "b"]].to_numpy(), team_pdf.label.to_numpy()
        )
        np.testing.assert_allclose(
            [model.intercept, *model.coefficients], expected, atol=1e-8
        )
