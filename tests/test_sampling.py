import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortwatch.operators import sampling
from cohortwatch.plans.history.queries import (
    folds_random,
    folds_stratified,
    split_stratified,
)
from tests.support import (
    assert_same_rows,
    evaluate,
    load,
    get_physical_plan,
    collect_tuples,
)


def create_labelled_df(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "IF(id % 4 = 0, 1, 0) AS label")


def spread(counts: pd.Series) -> int:
    return counts.max() - counts.min()


@pytest.mark.parametrize("count", [0, 1, 2, 15, 10_007])
def test_holdout_has_exact_size_and_preserves_class_proportions(spark, count):
    split_df = sampling.with_train_test_split(
        create_labelled_df(spark, count), ["id"], "label", stratified=True
    )
    split_pdf = split_df.toPandas()
    test_size = math.ceil(count / 5)
    assert (split_pdf.split == "test").sum() == test_size
    assert (split_pdf.split == "train").sum() == count - test_size
    for _, group in split_pdf.groupby("label"):
        assert (
            abs((group.split == "test").sum() - test_size * len(group) / count) <= 0.5
        )


def test_unlabelled_rows_are_excluded_from_train_and_test(spark):
    df = spark.range(20).selectExpr("id", "IF(id < 10, 2.5, NULL) AS label")
    split_df = sampling.with_train_test_split(df, ["id"], "label", stratified=False)
    counts_df = split_df.groupBy("split").count()
    assert_same_rows(counts_df, [("test", 2), ("train", 8), ("unlabelled", 10)])


def test_splits_and_folds_depend_on_seed_but_not_partitioning(spark):
    df = create_labelled_df(spark, 9000)

    def assign_splits_and_folds(source_df, seed):
        split_df = sampling.with_train_test_split(
            source_df, ["id"], "label", stratified=True, seed=seed
        )
        return sampling.with_folds(
            split_df, ["id"], "label", 3, stratified=True, seed=seed
        )

    baseline_df = assign_splits_and_folds(df, 42)
    assert "Exchange" not in get_physical_plan(baseline_df)
    repartitioned_df = df.repartition(7).sortWithinPartitions(-F.col("id"))
    assert_same_rows(
        assign_splits_and_folds(repartitioned_df, 42), collect_tuples(baseline_df)
    )
    assert sorted(collect_tuples(assign_splits_and_folds(df, 43))) != sorted(
        collect_tuples(baseline_df)
    )


@pytest.mark.parametrize(("count", "folds"), [(3, 5), (23, 5), (9001, 4)])
def test_fold_sizes_are_balanced_per_class_and_overall(spark, count, folds):
    folds_df = sampling.with_folds(
        create_labelled_df(spark, count), ["id"], "label", folds, stratified=True
    )
    folds_pdf = folds_df.toPandas()
    sizes = pd.crosstab(folds_pdf.label, folds_pdf.fold).reindex(
        columns=range(folds), fill_value=0
    )
    assert sizes.to_numpy().sum() == count
    assert max(spread(sizes.loc[0]), spread(sizes.loc[1]), spread(sizes.sum())) <= 1


def test_rejects_single_fold(spark):
    with pytest.raises(ValueError, match="two folds"):
        sampling.with_folds(
            create_labelled_df(spark, 5), ["id"], "label", 1, stratified=False
        )


def test_class_weight_is_one_for_single_class(spark):
    weight = sampling.balanced_class_weight(F.col("label"), (0, 12))
    assert evaluate(spark, weight, "label int", [1]) == [1.0]


@pytest.mark.parametrize(
    ("query", "table", "label"),
    [(split_stratified, "graduates", "final_cgpa")],
)
def test_holdout_queries_ignore_id_order(spark, larger_dir, query, table, label):
    split_pdf = query(spark, larger_dir).toPandas()
    assert sorted(split_pdf.record_id) == sorted(
        load(larger_dir, table).dropna(subset=label).record_id
    )
    assert (split_pdf.split == "test").sum() == math.ceil(len(split_pdf) / 5)
    assert abs(split_pdf.record_id.corr(split_pdf.split == "test")) < 0.05


@pytest.mark.parametrize(("query", "folds"), [(folds_random, 3), (folds_stratified, 5)])
def test_fold_queries_put_larger_folds_first(spark, larger_dir, query, folds):
    folds_pdf = query(spark, larger_dir).toPandas()
    total = load(larger_dir, "graduates").final_cgpa.count()
    expected = [total // folds + (fold < total % folds) for fold in range(folds)]
    assert folds_pdf.fold.value_counts().sort_index().tolist() == expected
    assert abs(folds_pdf.record_id.corr(folds_pdf.fold)) < 0.05
