"""Deterministic train/test splits and cross-validation folds of exact size.

Rows are ordered pseudo-randomly by a seeded hash of their key. The hash boundaries between splits
are computed once, after which a row's split follows from its own key. No shuffle is needed, and
assignments are unaffected by storage order or partition recomputation.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.quantiles import OrderStatistics

SEED = 42
TEST_FRACTION = Fraction(1, 5)
CLASSES = (0, 1)


def with_train_test_split(
    rows: DataFrame,
    key: Sequence[str],
    label_col: str,
    *,
    stratified: bool,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'test' for ``test_fraction`` of the labelled rows, rounded up, else 'train'.

    Rows with a null label are 'unlabelled'. ``stratified`` preserves the class proportions of a
    0/1 label. ``key`` must be unique.
    """

    def compute_split_sizes(stratum_sizes: list[int]) -> list[list[int]]:
        test_sizes = _allocate_proportionally(
            math.ceil(sum(stratum_sizes) * test_fraction), stratum_sizes
        )
        return [
            [test_size, total - test_size]
            for test_size, total in zip(test_sizes, stratum_sizes, strict=True)
        ]

    key_hash = F.xxhash64(F.lit(seed), F.lit("holdout"), *key)
    split_index = _assign_splits(
        rows, key_hash, _strata_conditions(label_col, stratified), compute_split_sizes
    )
    split = (
        F.when(split_index == 0, "test")
        .when(split_index == 1, "train")
        .otherwise("unlabelled")
    )
    return rows.withColumn("split", split)


def with_folds(
    rows: DataFrame,
    key: Sequence[str],
    label_col: str,
    num_folds: int,
    *,
    stratified: bool,
    seed: int = SEED,
) -> DataFrame:
    """Add a 0-based ``fold`` to the labelled rows. Sizes differ by at most 1, larger folds first.

    With ``stratified`` the sizes also differ by at most 1 within each class of a 0/1 label.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")

    def get_fold_size(total: int, fold: int) -> int:
        return total // num_folds + (fold < total % num_folds)

    def compute_fold_sizes(stratum_sizes: list[int]) -> list[list[int]]:
        # Allocate round-robin, with each stratum continuing from where the previous one stopped.
        return [
            [
                get_fold_size(end, fold) - get_fold_size(end - size, fold)
                for fold in range(num_folds)
            ]
            for size, end in zip(stratum_sizes, accumulate(stratum_sizes), strict=True)
        ]

    key_hash = F.xxhash64(F.lit(seed), F.lit("folds"), *key)
    return rows.withColumn(
        "fold",
        _assign_splits(
            rows,
            key_hash,
            _strata_conditions(label_col, stratified),
            compute_fold_sizes,
        ),
    )


def count_by_class(rows: DataFrame, label_col: str) -> tuple[int, ...]:
    """Return the row counts of class 0 and class 1."""
    return tuple(
        rows.agg(*(F.count_if(F.col(label_col) == value) for value in CLASSES)).first()
    )


def balanced_class_weight(label: Column, class_counts: Sequence[int]) -> Column:
    """Return a row weight that gives every non-empty class equal total weight and averages 1."""
    num_classes = sum(count > 0 for count in class_counts)
    weights = [
        sum(class_counts) / (num_classes * count) if count else 0.0
        for count in class_counts
    ]
    return F.lit(weights)[label.cast("int")]


def _strata_conditions(label_col: str, stratified: bool) -> list[Column]:
    if stratified:
        return [F.col(label_col) == value for value in CLASSES]
    return [F.col(label_col).isNotNull()]


def _allocate_proportionally(total: int, sizes: list[int]) -> list[int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    quotas = [Fraction(total * size, sum(sizes) or 1) for size in sizes]
    allocations = [math.floor(quota) for quota in quotas]
    indices_by_remainder = sorted(
        range(len(sizes)), key=lambda index: -(quotas[index] % 1)
    )
    for index in indices_by_remainder[: total - sum(allocations)]:
        allocations[index] += 1
    return allocations


def _assign_splits(
    rows: DataFrame,
    key_hash: Column,
    strata: list[Column],
    split_sizes_fn: Callable[[list[int]], list[list[int]]],
) -> Column:
    """Return the index of the split containing a row's hash, or null if it is in no stratum.

    ``split_sizes_fn`` maps the stratum sizes to the split sizes within each stratum.
    """
    conditions = {
        f"stratum_{index}": condition for index, condition in enumerate(strata)
    }
    order_stats = OrderStatistics(
        rows.select(
            *(
                F.when(condition, key_hash).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    sizes_by_stratum = split_sizes_fn([order_stats.count(name) for name in conditions])
    boundary_ranks = {
        name: [
            rank for rank in accumulate(split_sizes) if rank < order_stats.count(name)
        ]
        for name, split_sizes in zip(conditions, sizes_by_stratum, strict=True)
    }
    boundary_hashes = order_stats.values_at(
        (name, rank) for name, ranks in boundary_ranks.items() for rank in ranks
    )

    def get_split_index(name: str) -> Column:
        boundary_flags = (
            (key_hash >= boundary_hashes[name, rank]).cast("int")
            for rank in boundary_ranks[name]
        )
        return sum(boundary_flags, F.lit(0))

    return F.coalesce(
        *(
            F.when(condition, get_split_index(name))
            for name, condition in conditions.items()
        )
    )
