import json

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from cohortwatch.errors import MissingColumnsError, UntrainableDataError
from cohortwatch.learning.encoder import VECTOR, FeatureEncoder
from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.plans.course.queries import course_feature_matrix
from cohortwatch.schemas import Features

SCHEMA = "size double, constant double, blank double, colour string, unused string"
FEATURES = Features(("size", "constant", "blank"), ("colour", "unused"))
TRAINING_ROWS = [
    (1.0, "b"),
    (2.0, "b"),
    (3.0, ""),
    (10.0, "a"),
    (None, "a"),
    (None, None),
]


def create_features_df(spark, pairs):
    return create_literal_df(
        spark, [(size, 0.1, None, colour, None) for size, colour in pairs], SCHEMA
    )


def vectors(encoder, rows):
    arrays_df = encoder.encode(rows).select(vector_to_array(VECTOR))
    return np.array([row[0] for row in arrays_df.collect()])


@pytest.fixture(scope="module")
def encoder(spark):
    return FeatureEncoder.fit(create_features_df(spark, TRAINING_ROWS), FEATURES)


def test_drops_all_null_features_and_sorts_categories(encoder):
    assert encoder.slot_names == ["size", "constant", "colour_", "colour_a", "colour_b"]


def test_imputes_nulls_and_encodes_unseen_categories_as_zeros(spark, encoder):
    imputed = np.array([1, 2, 3, 10, 2.5, 2.5])
    z_median, z_ten = (np.array([2.5, 10]) - imputed.mean()) / imputed.std()
    actual = vectors(
        encoder, create_features_df(spark, [(None, None), (10.0, "z"), (10.0, "")])
    )
    np.testing.assert_allclose(
        actual, [[z_median, 0, 0, 1, 0], [z_ten, 0, 0, 0, 0], [z_ten, 0, 1, 0, 0]]
    )


def test_encoder_round_trips_through_json(encoder):
    assert (
        FeatureEncoder.from_dict(json.loads(json.dumps(encoder.to_dict()))) == encoder
    )


def test_encode_reports_missing_columns(spark, encoder):
    with pytest.raises(MissingColumnsError, match="size, colour"):
        encoder.encode(
            create_features_df(spark, TRAINING_ROWS).drop("size", "colour", "blank")
        )


def test_fit_fails_when_all_features_are_null(spark):
    with pytest.raises(UntrainableDataError):
        FeatureEncoder.fit(
            create_features_df(spark, TRAINING_ROWS), Features(("blank",), ("unused",))
        )


def test_high_cardinality_feature_gets_one_named_slot_per_category(spark):
    schools_df = spark.range(5_001).selectExpr("format_string('%04d', id) AS school")
    encoder = FeatureEncoder.fit(
        schools_df.filter("school < '5000'"), Features((), ("school",))
    )
    assert encoder.slot_names == [f"school_{i:04d}" for i in range(5_000)]
    slots = [
        row[VECTOR].indices.tolist() for row in encoder.encode(schools_df).collect()
    ]
    assert slots == [*([i] for i in range(5_000)), []]


def test_fold_encoders_exclude_their_validation_fold(spark):
    rows = create_features_df(spark, TRAINING_ROWS).selectExpr(
        "*", "int(coalesce(size, 0)) % 3 AS fold"
    )
    for fold, actual in enumerate(FeatureEncoder.fit_folds(rows, FEATURES, 3)):
        expected = FeatureEncoder.fit(rows.filter(f"fold <> {fold}"), FEATURES)
        assert actual.slot_names == expected.slot_names
        np.testing.assert_allclose(vectors(actual, rows), vectors(expected, rows))
