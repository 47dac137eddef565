"""Salted joins must match unsalted joins while distributing a hot key across many tasks."""

import pytest
from pyspark.sql import functions as F

from cohortwatch.operators.joins import skew_lookup_join, join_many_to_many
from tests.support import (
    assert_same_rows,
    configured,
    largest_task_share,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 4 WHEN id % 101 > 0 THEN id % 300 END AS key"
    )


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(200).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join(rows, table, how):
    salted_df = skew_lookup_join(rows, table, ["key"], identity=["id"], how=how)
    assert_same_rows(
        salted_df,
        collect_tuples(rows.join(table, "key", how).select(salted_df.columns)),
    )


def test_lookup_join_distributes_hot_key(spark, rows, table):
    with configured(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert largest_task_share(rows.join(table, "key", "left")) >= 0.5
        assert (
            largest_task_share(skew_lookup_join(rows, table, ["key"], identity=["id"]))
            < 0.15
        )


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(150, 150), (3, 3000), (3000, 3)]
)
def test_many_to_many_join_returns_all_pairs_without_skew(spark, left_rows, right_rows):
    def create_skewed_df(num_rows):
        return spark.range(num_rows).selectExpr(
            "id", "IF(id % 3 = 0, id % 7, NULL) AS key"
        )

    left_df = create_skewed_df(left_rows)
    right_df = create_skewed_df(right_rows)
    with configured(spark, {"spark.sql.shuffle.partitions": "40"}):
        pairs_df = join_many_to_many(
            left_df, right_df, ["key"], identity=["id"], pairs_per_task=50
        )
        assert largest_task_share(pairs_df) < 0.15

    unsalted_df = left_df.alias("x").join(
        right_df.alias("y"), F.col("x.key").eqNullSafe(F.col("y.key"))
    )
    assert pairs_df.columns == ["key", "id_x", "id_y"]
    assert_same_rows(
        pairs_df, collect_tuples(unsalted_df.select("x.key", "x.id", "y.id"))
    )
