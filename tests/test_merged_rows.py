"""Compare boosting on merged and unmerged rows, using synthetic data with few features."""

import numpy as np
import pytest

from cohortwatch.learning import merged_rows
from cohortwatch.learning.families import Boosting
from cohortwatch.learning.merged_rows import COUNT_COLUMN, should_merge_rows, merged
from tests.test_binned_forest import (
    CLASS,
    NUMBER,
    build_large_training_set,
    create_synthetic_df,
    predict_scores,
)


@pytest.fixture(scope="module")
def data(spark):
    return build_large_training_set(create_synthetic_df(spark, 30_000, teams=2))


def test_merge_aggregates_rows_by_bin_combination(data):
    binned = data.large.binned()
    with merged(binned, "label", 1) as aggregated:
        blocks = aggregated.blocks.collect()
    codes = np.hstack([np.stack(codes) for _, codes, _ in binned.blocks.collect()])
    assert aggregated.size == np.unique(codes, axis=1).shape[1] < binned.size / 3
    assert (
        sum(int(columns[COUNT_COLUMN].sum()) for *_, columns in blocks) == binned.size
    )
    assert (
        sum(columns["label"].sum() for *_, columns in blocks)
        == data.labels[CLASS].positives
    )


@pytest.mark.parametrize("target", [CLASS, NUMBER])
def test_merge_does_not_change_boosted_trees(data, target, monkeypatch):
    params = Boosting(trees=5, max_depth=2, min_leaf=40)
    assert should_merge_rows(data.large.binned())
    actual = data.fit(target, params)
    monkeypatch.setattr(merged_rows, "_MOST_COMBINATIONS_PER_ROW", 0)
    expected = data.fit(target, params)
    for tree, expected_tree in zip(
        actual.parts[0].trees, expected.parts[0].trees, strict=True
    ):
        np.testing.assert_equal(
            (tree.cell, tree.rows), (expected_tree.cell, expected_tree.rows)
        )
    np.testing.assert_allclose(
        predict_scores(actual, data), predict_scores(expected, data), atol=1e-9
    )
