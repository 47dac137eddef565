"""Tests for random forests on tables too large for MLlib, using synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest

from cohortwatch.learning import ensembles, fitting
from cohortwatch.learning.bundle import ModelBundle
from cohortwatch.learning.families import (
    CLASSIFIER,
    REGRESSOR,
    Forest,
    Logistic,
    Target,
)
from cohortwatch.learning.fitting import add_model_scores, build_training_set
from cohortwatch.schemas import Features
from tests.support import assert_same_rows, rmse, collect_tuples

FEATURES = Features(("signal", "absences"), ("team", "side"))
CLASS = Target("label", CLASSIFIER)
NUMBER = Target("outcome", REGRESSOR)


def create_synthetic_df(spark, num_rows, teams=300):
    outcome_expr = "sin(id) + sin(id * 77) / 5 + IF(id % 4 = 0, 1, 0)"
    return spark.range(num_rows).selectExpr(
        "id",
        "IF(id % 41 = 0, NULL, sin(id)) AS signal",
        "floor(pow(cos(id * id), 8) * 60) AS absences",
        f"IF(id % 4 = 0, 'large', concat('t', id div 4 % {teams})) AS team",
        "IF(id % 9 = 0, NULL, concat('s', id % 3)) AS side",
        f"{outcome_expr} AS outcome",
        f"IF({outcome_expr} > 0.9, 1, 0) AS label",
    )


def build_large_training_set(rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fitting, "_MOST_ROWS_FOR_MLLIB_TREES", 0)
        return build_training_set(rows, FEATURES, ["id"], [CLASS, NUMBER])


def predict_scores(model, training_set):
    return (
        add_model_scores(training_set.encoded, {"score": model})
        .select("score")
        .toPandas()
        .score.to_numpy()
    )


@pytest.fixture(scope="module")
def data(spark):
    return build_large_training_set(create_synthetic_df(spark, 3_001))


def test_large_table_uses_few_bytes_per_row_despite_high_cardinality(
    spark, monkeypatch
):
    monkeypatch.setattr(ensembles.RandomForestRegressor, "fit", None)
    df = create_synthetic_df(spark, 100_001, teams=2_000)
    training_set = build_training_set(df, FEATURES, ["id"], [NUMBER])
    model = training_set.fit(
        NUMBER, Forest(4, max_depth=6, min_leaf=3, max_features="all")
    )
    blocks = training_set.large.binned().blocks.collect()
    assert sum(len(labels["outcome"]) for _, _, labels in blocks) == 100_001
    assert (
        sum(packed.nbytes for _, codes, _ in blocks for packed in codes) <= 4 * 100_001
    )
    scored_pdf = (
        ModelBundle(training_set.encoder, {"y": model}).score(df, y="y").toPandas()
    )
    assert (
        rmse(scored_pdf.outcome, scored_pdf.y) < 0.2
        and training_set.smallest_leaf(model) >= 3
    )
    top_slots = np.argsort(-model.importances())[:2]
    assert [training_set.encoder.slot_names[slot] for slot in top_slots] == [
        "signal",
        "team_large",
    ]


def test_each_tree_uses_its_own_bootstrap_sample_and_feature_subset(data):
    forest = data.fit(NUMBER, Forest(200, max_depth=1, max_features="0.25")).parts[0]
    sample_sizes = [tree.rows[0] for tree in forest.trees]
    assert np.mean(sample_sizes) == pytest.approx(data.size, rel=0.01)
    assert np.var(sample_sizes) == pytest.approx(data.size, rel=0.3)
    splits_on_signal = [forest.bins.slots[tree.cell[0]] == 0 for tree in forest.trees]
    assert np.mean(splits_on_signal) == pytest.approx(0.25, abs=0.1)


def test_balanced_forest_weights_classes_equally(data):
    no_split_params = Forest(20, max_depth=3, min_leaf=5_000)
    positive_rate = data.labels[CLASS].positives / data.size
    assert predict_scores(data.fit(CLASS, no_split_params), data) == pytest.approx(
        positive_rate, abs=0.01
    )
    balanced_model = data.fit(CLASS, replace(no_split_params, balanced=True))
    assert predict_scores(balanced_model, data) == pytest.approx(0.5, abs=0.01)


def test_forest_is_independent_of_partitioning_and_later_trees(spark, data):
    params = Forest(50, max_depth=3, max_features="0.7")
    repartitioned_data = build_large_training_set(
        create_synthetic_df(spark, 3_001).repartition(5)
    )
    truncated_model = repartitioned_data.fit(
        NUMBER, replace(params, trees=60)
    ).first_trees(50)
    np.testing.assert_array_equal(
        predict_scores(truncated_model, data),
        predict_scores(data.fit(NUMBER, params), data),
    )


def test_reloaded_models_score_identically_including_unseen_categories(
    spark, data, output_dir
):
    forest = data.fit(NUMBER, Forest(3, max_depth=4, max_features="all"))
    logistic = data.fit(CLASS, Logistic(tolerance=1e-2))
    bundle = ModelBundle(data.encoder, {CLASSIFIER: logistic, REGRESSOR: forest})
    bundle.save(spark, output_dir)
    df = create_synthetic_df(spark, 2_000, teams=500)
    scored_df = ModelBundle.load(spark, output_dir).score(
        df, classifier="p", regressor="y"
    )
    assert (
        scored_df.columns == [*df.columns, "p", "y"]
        and scored_df.where("y IS NULL").isEmpty()
    )
    assert_same_rows(
        scored_df, collect_tuples(bundle.score(df, classifier="p", regressor="y"))
    )
