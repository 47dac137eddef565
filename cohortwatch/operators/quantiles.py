"""Exact quantiles computed without collecting all of a column's distinct values in one task.

Global quantiles use iterative range narrowing: a quantile sketch bounds the target rank and the
next scan considers only that range, until few enough values remain to collect. No rows are
shuffled; ten million rows take two scans and a trillion take four. Grouped quantiles use running
totals over value counts, which stay distributed regardless of the number of groups.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortwatch.operators.windows import (
    WindowFunction,
    group_sum,
    running_sum,
    with_windows,
)

MAX_COLLECTED_VALUES = 50_000

# The sketch returns values at equal rank steps, with an error of at most half a step. A narrowed
# range covers the target rank's step plus one on either side, so it is at most four steps wide.
_SKETCH_STEPS = 1_000
_ACCURACY = 2 * _SKETCH_STEPS
_MAX_BRACKET_STEPS = 4

# A single task merges all partial sketches, so cap the number of partitions per scan.
_MAX_SKETCHES = 4_096


@dataclass(frozen=True)
class _ValueRange:
    """An open interval over one column's values. A bound of None means unbounded."""

    column: str
    low: float | None = None
    high: float | None = None
    listable: bool = False

    def measure(self) -> Column:
        """Aggregate exact counts in and around the range, plus its sorted values or a sketch."""
        value = F.col(self.column)
        is_out_of_range = (value <= self.low) | (value >= self.high)
        in_range_value = F.when(is_out_of_range, None).otherwise(value)
        if self.listable:
            sorted_values = F.sort_array(F.collect_list(in_range_value))
        else:
            fractions_json = F.lit(
                str([step / _SKETCH_STEPS for step in range(_SKETCH_STEPS + 1)])
            )
            sorted_values = F.percentile_approx(
                in_range_value, F.from_json(fractions_json, "array<double>"), _ACCURACY
            )
        return F.struct(
            F.count_if(value < self.low).alias("below_low"),
            F.count_if(value <= self.low).alias("skipped"),
            F.count(in_range_value).alias("size"),
            F.count_if(value == self.high).alias("at_high"),
            sorted_values.alias("marks"),
        )

    def locate(self, rank: int, stats: Row, listable_values: int) -> "float | _Bracket":
        """Return the value at ``rank`` if ``stats`` determines it, else the next range to scan.

        Correctness depends only on the exact counts; an inaccurate sketch just costs an extra scan.
        """
        offset = rank - stats.skipped
        if offset < 0:
            return (
                self.low
                if rank >= stats.below_low
                else _ValueRange(self.column, high=self.low)
            )
        if offset >= stats.size:
            is_at_upper_bound = offset < stats.size + stats.at_high
            return (
                self.high
                if is_at_upper_bound
                else _ValueRange(self.column, low=self.high)
            )
        if self.listable:
            return stats.marks[offset]
        if stats.size < _MAX_BRACKET_STEPS * _SKETCH_STEPS:
            return replace(self, listable=True)

        step = offset * _SKETCH_STEPS // stats.size
        return _ValueRange(
            self.column,
            stats.marks[step - 1] if step > 1 else self.low,
            stats.marks[step + 2] if step + 2 < _SKETCH_STEPS else self.high,
            listable=stats.size * _MAX_BRACKET_STEPS / _SKETCH_STEPS <= listable_values,
        )


class OrderStatistics:
    """Finds the values at given ranks in the numeric columns of a DataFrame, ignoring nulls."""

    def __init__(self, columns: DataFrame, listable_values: int = MAX_COLLECTED_VALUES):
        self._columns = columns.coalesce(_MAX_SKETCHES)
        self._listable_values = listable_values
        self._seen: dict[_ValueRange, Row] = {}
        self._scan(_ValueRange(name) for name in columns.columns)

    def count(self, column: str) -> int:
        """Return the number of non-null values in a column."""
        return self._seen[_ValueRange(column)].size

    def values_at(
        self, ranks: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], float]:
        """Return the value for each (column, rank). Ranks are 0-based, in ascending order."""
        results = {target: _ValueRange(target[0]) for target in ranks}
        while pending_ranges := {
            k: v for k, v in results.items() if isinstance(v, _ValueRange)
        }:
            self._scan(pending_ranges.values())
            for (column, rank), value_range in pending_ranges.items():
                stats = self._seen[value_range]
                results[column, rank] = value_range.locate(
                    rank, stats, self._listable_values
                )
        return results

    def _scan(self, ranges: Iterable[_ValueRange]) -> None:
        uncached = [
            value_range
            for value_range in dict.fromkeys(ranges)
            if value_range not in self._seen
        ]
        if uncached:
            agg_exprs = [
                value_range.measure().alias(f"_{i}")
                for i, value_range in enumerate(uncached)
            ]
            self._seen.update(
                zip(uncached, self._columns.agg(*agg_exprs).first(), strict=True)
            )


def exact_quantiles(
    rows: DataFrame, column: str, fractions: Sequence[float]
) -> list[float | None]:
    """Return a column's quantiles, interpolated at position q(n - 1); None if it has no values."""
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"quantiles lie between 0 and 1, not at {fractions}")
    order_stats = OrderStatistics(
        rows.select(F.col(column).cast("double").alias(column))
    )
    count = order_stats.count(column)
    if count == 0:
        return [None] * len(fractions)

    positions = [fraction * (count - 1) for fraction in fractions]
    values = order_stats.values_at(
        (column, rank)
        for pos in positions
        for rank in (math.floor(pos), math.ceil(pos))
    )
    return [
        _interpolate(
            values[column, math.floor(pos)], values[column, math.ceil(pos)], pos % 1
        )
        for pos in positions
    ]


def _interpolate(lower: float, upper: float, weight: float) -> float:
    """Interpolate linearly from the nearer endpoint so the result stays within the interval."""
    gap = upper - lower
    return lower + gap * weight if weight < 0.5 else upper - gap * (1 - weight)


def rank_value_counts(
    counts_df: DataFrame, by: Sequence[str], **extra_windows: WindowFunction
) -> DataFrame:
    """Add the running and total counts that ``quantile_from_ranks`` requires.

    ``counts_df`` holds counts of non-null values, with columns (``by``, value, rows).
    """
    return with_windows(
        counts_df,
        by,
        ["value"],
        rows_so_far=running_sum("rows"),
        total=group_sum("rows"),
        **extra_windows,
    )


def quantile_from_ranks(fraction: float) -> Column:
    """Return an aggregate for a group's interpolated quantile over ``rank_value_counts`` output."""
    position = (F.col("total") - 1) * fraction
    lower = F.min(F.when(F.col("rows_so_far") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("rows_so_far") > F.ceil(position), F.col("value")))
    weight = F.min(position - F.floor(position))
    gap = upper - lower
    return F.when(weight < 0.5, lower + gap * weight).otherwise(
        upper - gap * (1 - weight)
    )


def grouped_quantiles(
    rows: DataFrame, by: Sequence[str], column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute ``records`` and the named exact quantiles for each group with a non-null value."""
    counts_df = (
        rows.filter(F.col(column).isNotNull())
        .groupBy(*by, F.col(column).cast("double").alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    quantile_exprs = [
        quantile_from_ranks(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    ranked_df = rank_value_counts(counts_df, by)
    return ranked_df.groupBy(*by).agg(F.sum("rows").alias("records"), *quantile_exprs)
