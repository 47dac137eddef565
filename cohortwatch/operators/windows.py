"""Skew-resistant window functions for groups of any size, up to the whole table.

A standard window processes each group in a single task. Here the rows are range-partitioned
into slices by (group, order), using uniformly sampled keys as boundaries, and the window runs
within each slice. Results for a group that spans several slices are combined using per-slice
partial aggregates. Each boundary splits at most one group, so there are at most two partial
aggregates per boundary and 65,536 in total, regardless of data size. Only these aggregates are
broadcast, and the rows themselves are shuffled once.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortwatch.operators.probing import sample_values

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into three steps so it can be evaluated per slice.

    ``summary`` is the partial aggregate of a slice. ``carry`` takes that column and a window over
    the group's slices, and returns the value carried into each slice from the others. ``finish``
    takes the carry (null if there is none) and a window over the slice's rows, and returns the
    final result.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(*_PRECEDING_FRAME))


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return WindowFunction(
        F.count("*"),
        _sum_preceding_slices,
        lambda carry, rows: F.zeroifnull(carry.cast("bigint"))
        + F.row_number().over(rows),
    )


def running_sum(value: Column | str) -> WindowFunction:
    """Return the cumulative sum of a non-null value within the group, including the current row."""
    return WindowFunction(
        F.sum(value),
        _sum_preceding_slices,
        lambda carry, rows: (
            F.coalesce(carry, F.lit(0))
            + F.sum(value).over(rows.rowsBetween(*_CUMULATIVE_FRAME))
        ),
    )


def _group_aggregate(
    agg_func: Callable[..., Column], value: Column | str
) -> WindowFunction:
    return WindowFunction(
        agg_func(value),
        lambda summary, slices: agg_func(summary).over(
            slices.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda carry, rows: F.coalesce(
            carry, agg_func(value).over(rows.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )


def group_sum(value: Column | str) -> WindowFunction:
    """Return the sum over the entire group."""
    return _group_aggregate(F.sum, value)


def group_min(value: Column | str) -> WindowFunction:
    """Return the minimum over the entire group."""
    return _group_aggregate(F.min, value)


def lag(value: Column | str) -> WindowFunction:
    """Return the previous row's value, or null for the first row of a group."""
    return WindowFunction(
        F.max_by(value, "_sort_key"),
        lambda summary, slices: F.lag(summary).over(slices),
        lambda carry, rows: (
            F.when(F.row_number().over(rows) == 1, carry).otherwise(
                F.lag(value).over(rows)
            )
        ),
    )


def desc_sort_keys(value: Column) -> list[Column]:
    """Return ``with_windows`` sort keys that order a numeric column descending, nulls last."""
    return [value.isNull(), -value]


def with_windows(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **functions: WindowFunction,
) -> DataFrame:
    """Add one window column per keyword argument, partitioned by ``by`` and sorted by ``order``.

    ``order`` is ascending with nulls first, and must be unique within a group. ``by`` may be
    empty. The sort keys are scanned once eagerly to sample the slice boundaries, and ``rows`` is
    scanned twice more when the result is evaluated; cache it first if it is expensive to compute.
    """
    order_cols = [F.col(col) if isinstance(col, str) else col for col in order]
    group_key = F.struct(*by) if by else F.lit(0)
    sort_key = F.struct(
        F.xxhash64(group_key).alias("group"),
        *(col.alias(f"term_{index}") for index, col in enumerate(order_cols)),
    )
    boundary_keys = sample_values(rows, sort_key, identity=sort_key)
    sliced_df = _slice(rows.withColumn("_sort_key", sort_key), boundary_keys)
    if boundary_keys:
        join_condition = (F.col("_slice") == F.col("_carry_slice")) & (
            group_key == F.col("_carry_group")
        )
        sliced_df = sliced_df.join(
            F.broadcast(_compute_slice_carries(sliced_df, group_key, functions)),
            join_condition,
            "left",
        )

    row_window = Window.partitionBy("_slice", *by).orderBy(*order_cols)
    result_cols = {
        name: function.finish(
            F.col("_carry")[name] if boundary_keys else F.lit(None), row_window
        )
        for name, function in functions.items()
    }
    return sliced_df.withColumns(result_cols).drop(
        *sliced_df.columns[len(rows.columns) :]
    )


def _slice(keyed_df: DataFrame, boundary_keys: list[dict]) -> DataFrame:
    """Add each row's ``_slice`` index and flag groups at a slice boundary with ``_touches_cut``."""
    sort_key = F.col("_sort_key")
    slice_index = F.col("_slice")
    # Pass the boundaries as a scalar subquery; a literal would be inlined throughout the plan.
    boundaries_df = keyed_df.sparkSession.sql(
        "VALUES (?) AS cuts(keys)", [json.dumps(boundary_keys)]
    )
    parsed_keys = F.from_json("keys", ArrayType(keyed_df.schema["_sort_key"].dataType))
    boundaries = boundaries_df.select(F.sort_array(parsed_keys)).scalar()

    # Binary search with one projection per step: projections support codegen, lambdas do not.
    sliced_df = keyed_df.withColumn("_slice", F.lit(0))
    for power in reversed(range(len(boundary_keys).bit_length())):
        reaches_boundary = (
            F.get(boundaries, slice_index + (2**power - 1)) <= sort_key
        ).eqNullSafe(True)
        sliced_df = sliced_df.withColumn(
            "_slice", slice_index + reaches_boundary.cast("int") * 2**power
        )

    # The explode stops the optimiser from inlining all the search steps into a downstream filter.
    sliced_df = sliced_df.withColumn("_slice", F.explode(F.array(slice_index)))
    boundary_group_hashes = (
        F.get(boundaries, index)["group"] for index in (slice_index - 1, slice_index)
    )
    return sliced_df.withColumn(
        "_touches_cut", sort_key["group"].isin(*boundary_group_hashes)
    )


def _compute_slice_carries(
    sliced_df: DataFrame, group_key: Column, functions: dict[str, WindowFunction]
) -> DataFrame:
    """Compute the carry values for each slice of the groups that touch a slice boundary."""
    # Including the hash gives the window a partition key even when the whole table is one group.
    group_hash = F.min("_sort_key.group").alias("_group_hash")
    summaries_df = (
        sliced_df.filter("_touches_cut")
        .groupBy(group_key.alias("_carry_group"), F.col("_slice").alias("_carry_slice"))
        .agg(
            group_hash,
            *(function.summary.alias(name) for name, function in functions.items()),
        )
    )
    slice_window = Window.partitionBy("_group_hash", "_carry_group").orderBy(
        "_carry_slice"
    )
    carry_cols = [
        fn.carry(F.col(name), slice_window).alias(name)
        for name, fn in functions.items()
    ]
    return summaries_df.select(
        "_carry_group", "_carry_slice", F.struct(*carry_cols).alias("_carry")
    )
