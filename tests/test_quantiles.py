import math

import numpy as np
import pytest

from cohortwatch.operators.quantiles import (
    OrderStatistics,
    exact_quantiles,
    grouped_quantiles,
)
from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.plans.history.queries import approx_outcome_quantiles
from tests.support import assert_same_rows, load

FRACTIONS = [0.0, 0.001, 0.25, 0.5, 0.75, 0.9999, 1.0]


@pytest.mark.parametrize(
    "value",
    [
        "sin(id) * 1000",
        "IF(id % 3 = 0, 0.25, sin(id))",
        "IF(id % 7 = 0, NULL, CAST(id % 4 AS DOUBLE))",
        "exp(id / 400)",
    ],
)
def test_exact_quantiles_match_numpy(spark, value):
    df = spark.range(120_001, numPartitions=7).selectExpr(f"{value} AS value")
    values = df.toPandas().value.dropna()
    assert exact_quantiles(df, "value", FRACTIONS) == pytest.approx(
        np.quantile(values, FRACTIONS), rel=1e-12
    )


@pytest.mark.parametrize(
    ("values", "median"), [([1, 2, 3, 10], 2.5), ([4], 4.0), ([None], None), ([], None)]
)
def test_median_of_small_or_empty_input(spark, values, median):
    df = create_literal_df(spark, [(value,) for value in values], "value int")
    assert exact_quantiles(df, "value", [0.5]) == [median]


def test_rejects_fraction_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(3), "id", [25])


def test_iterative_narrowing_finds_exact_64_bit_values(spark):
    df = spark.range(2_000_000, numPartitions=8).selectExpr("xxhash64(id) AS value")
    sorted_values = np.sort(df.toArrow()["value"].to_numpy())
    ranks = [0, 1, 399_999, 1_000_000, 1_999_999]
    actual = OrderStatistics(df, listable_values=100).values_at(
        ("value", r) for r in ranks
    )
    assert actual == {("value", rank): sorted_values[rank] for rank in ranks}


def test_low_accuracy_sketch_still_gives_exact_values(spark, monkeypatch):
    df = spark.range(100_001).selectExpr("id * 7919 % 100001 AS value")
    with monkeypatch.context() as patch:
        patch.setattr("cohortwatch.operators.quantiles._ACCURACY", 10)
        statistics = OrderStatistics(df)
    ranks = [3_000, 25_000, 50_000, 97_000]
    assert (
        list(statistics.values_at(("value", rank) for rank in ranks).values()) == ranks
    )


def test_grouped_quantiles_match_numpy(spark, as_if_large):
    df = spark.range(5000).selectExpr(
        "IF(id % 3 = 0, -1, floor(sqrt(id))) AS name",
        "IF(id % 17 = 1, NULL, round(sin(id), 2)) AS value",
    )
    groups = df.toPandas().dropna().groupby("name").value
    expected = [
        (name, len(group), *np.quantile(group, [0, 0.25, 1])) for name, group in groups
    ]
    fractions = {"lowest": 0.0, "q25": 0.25, "highest": 1.0}
    assert_same_rows(grouped_quantiles(df, ["name"], "value", fractions), expected)


def test_approximate_quartiles_are_within_rank_tolerance(spark, larger_dir):
    labelled = (
        load(larger_dir, "graduates")
        .dropna(subset="final_cgpa")
        .fillna({"programme": "?"})
    )
    rows = approx_outcome_quantiles(spark, larger_dir).collect()
    assert len(rows) == labelled.programme.nunique() + 1
    for row in rows:
        in_programme = labelled.programme == (row.programme or "?")
        values = sorted(labelled.final_cgpa[in_programme | (row.scope == "all")])
        assert row.records == len(values)
        for fraction, actual in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            min_rank = max(math.floor((fraction - 0.001) * len(values)), 1)
            max_rank = min(math.ceil((fraction + 0.001) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= actual <= values[max_rank - 1]
