"""Aggregation helpers shared by the reports. All use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.text import column_named


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``, with nulls sorting first."""
    value_cols = [column_named(name) for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def aggregate_with_total(
    rows: DataFrame, group_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate overall (scope 'all') and per group (scope ``group_col``) in one pass."""
    scope = (
        F.when(F.grouping(group_col) == 1, "all").otherwise(group_col).alias("scope")
    )
    totals = rows.rollup(group_col).agg(scope, *aggregates)
    return totals.select("scope", *(name for name in totals.columns if name != "scope"))


def with_scopes(rows: DataFrame, group_col: str) -> DataFrame:
    """Emit each row twice: once with scope 'all' and a null group, once with scope ``group_col``.

    Use this instead of ``aggregate_with_total`` for metrics that need multiple aggregation stages.
    """
    scoped = rows.withColumn("scope", F.explode(F.lit(["all", group_col])))
    return scoped.withColumn(
        group_col, F.when(F.col("scope") == group_col, F.col(group_col))
    )


def safe_divide(
    numerator: Column, denominator: Column, if_undefined: float = 0.0
) -> Column:
    """Divide two columns, returning ``if_undefined`` if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(if_undefined))
