"""Fit one small logistic regression per group, for any number of groups of any size at once.

MLlib fits one model per job, and fitting each group inside a task fails on the largest group.
Instead, all groups take their Newton steps together: each pass computes every group's gradient
and Hessian in one aggregation, then solves for the steps with column expressions. Convergence
takes about ten passes. The rows are shuffled once, with large groups split into several shards.
"""

import warnings
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.execution import cached
from cohortwatch.learning.fitting import ConvergenceWarning
from cohortwatch.operators.reshaping import union_all
from cohortwatch.session import new_scratch_path
from cohortwatch.sources.tables import write_table

ROWS_PER_SHARD = 500_000

# Newton's method converges quadratically, so the remaining error is far below this tolerance.
_STEP_TOLERANCE = 1e-6

# Relative loss increase attributable to floating-point summation order alone.
_LOSS_TOLERANCE = 1e-9


def fit_per_group(
    rows: DataFrame,
    group_col: str,
    key: Sequence[str],
    features: Sequence[str],
    label_col: str,
    c: float = 1.0,
    max_passes: int = 100,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return an ``intercept`` and a ``coefficients`` array for each group that has both classes.

    Each model minimises half the squared coefficient norm plus ``c`` times the class-balanced
    log loss. ``rows`` must have standardised, non-null features and a ``records`` column holding
    the group's row count.
    """
    spark = rows.sparkSession
    terms = range(len(features) + 1)
    num_shards = F.ceil(F.col("records") / rows_per_shard).cast("int")
    sharded = (
        rows.select(
            group_col,
            F.pmod(F.hash(*key), num_shards).alias("shard"),
            label_col,
            *features,
        )
        .repartition(group_col, "shard")
        .sortWithinPartitions(group_col, "shard")
    )
    newton = _NewtonIteration(group_col, features, label_col, c)
    scratch_path = new_scratch_path(spark, "newton-passes")

    with cached(sharded) as data:
        active, finished = newton.start(data), []
        for iteration in range(max_passes):
            state = write_table(
                newton.step(data, active), f"{scratch_path}/{iteration}"
            )
            finished.append(state.filter("converged"))
            active = state.filter(~F.col("converged"))
            if active.isEmpty():
                break
        else:
            message = f"{active.count()} groups did not converge in {max_passes} passes"
            warnings.warn(message, ConvergenceWarning, stacklevel=2)
            finished.append(active)

    intercept, *coefficients = (F.col(f"beta_{term}") for term in terms)
    return union_all(finished).select(
        group_col,
        intercept.alias("intercept"),
        F.array(*coefficients).alias("coefficients"),
    )


class _NewtonIteration:
    """Column expressions for one Newton iteration. Term 0 is the unpenalised intercept.

    A group's state holds the candidate coefficients (``beta_N``) and the best coefficients so far
    (``best_N``) with their ``best_loss``. A step that increases the loss is halved (backtracking).
    """

    def __init__(
        self, group_col: str, features: Sequence[str], label_col: str, c: float
    ):
        self._group = group_col
        self._label = F.col(label_col)
        self._c = c
        self._inputs = [F.lit(1.0), *map(F.col, features)]
        self._terms = range(len(self._inputs))
        self._state = ["shards", "weight_0", "weight_1", "best_loss"]
        self._state += [
            f"{prefix}_{term}" for prefix in ("beta", "best") for term in self._terms
        ]
        self._sums = self._derivatives()
        self._updates = [*map(self._eliminate, self._terms), self._move()]

    def start(self, data: DataFrame) -> DataFrame:
        """Return the initial state, with zero coefficients, for groups that have both classes."""
        weights = [
            F.try_divide(self._c * F.count("*"), 2 * F.count_if(self._label == value))
            for value in (0, 1)
        ]
        group_stats = data.groupBy(self._group).agg(
            (F.max("shard") + 1).alias("shards"),
            *(weight.alias(f"weight_{value}") for value, weight in enumerate(weights)),
        )
        zeros = {
            name: F.lit(0.0) for name in self._state if name not in group_stats.columns
        }
        return group_stats.dropna().withColumns(
            {**zeros, "best_loss": F.lit(float("inf"))}
        )

    def step(self, data: DataFrame, state: DataFrame) -> DataFrame:
        """Return the next state of every group in ``state``, with a ``converged`` flag."""
        per_shard = state.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
        state_cols = [F.first(name).alias(name) for name in self._state]
        totals = (
            data.join(per_shard, [self._group, "shard"])
            .groupBy(self._group)
            .agg(*state_cols, *self._sums)
        )
        for columns in self._updates:
            totals = totals.withColumns(columns)
        return totals.select(self._group, *self._state, "converged")

    def _derivatives(self) -> list[Column]:
        """Build aggregates for the penalised ``loss``, gradient ``slope_N`` and Hessian ``curve_N_M``."""
        x, y = self._inputs, self._label
        margin = sum(F.col(f"beta_{term}") * x[term] for term in self._terms)
        prob = 1 / (1 + F.exp(-margin))
        weight = F.when(y == 1, F.col("weight_1")).otherwise(F.col("weight_0"))
        log_loss = (
            F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - y * margin
        )
        penalised = {term: F.first(f"beta_{term}") for term in self._terms[1:]}

        penalty = sum(beta * beta for beta in penalised.values()) / 2
        sums = {"loss": F.sum(weight * log_loss) + penalty}
        for term in self._terms:
            sums[f"slope_{term}"] = F.sum(
                weight * (prob - y) * x[term]
            ) + penalised.get(term, 0)
        for row, column in combinations_with_replacement(self._terms, 2):
            hessian_entry = F.sum(weight * prob * (1 - prob) * x[row] * x[column])
            hessian_entry += int(row == column and row in penalised)
            sums[f"curve_{row}_{column}"] = sums[f"curve_{column}_{row}"] = (
                hessian_entry
            )
        return [total.alias(name) for name, total in sums.items()]

    def _eliminate(self, pivot: int) -> dict[str, Column]:
        """Build one Gauss-Jordan elimination step. After the last, ``slope_N`` is the Newton step."""
        updates = {}
        for template in [
            "slope_{}",
            *(f"curve_{{}}_{term}" for term in self._terms[pivot + 1 :]),
        ]:
            scaled = F.try_divide(template.format(pivot), f"curve_{pivot}_{pivot}")
            for row in self._terms:
                reduced = (
                    F.col(template.format(row)) - F.col(f"curve_{row}_{pivot}") * scaled
                )
                updates[template.format(row)] = scaled if row == pivot else reduced
        return updates

    def _move(self) -> dict[str, Column]:
        solved = F.col("slope_0").isNotNull()
        improved = solved & (
            F.col("loss") <= F.col("best_loss") * (1 + _LOSS_TOLERANCE)
        )
        max_step = F.array_max(
            F.array(*(F.abs(f"slope_{term}") for term in self._terms))
        )
        updates = {
            "converged": improved & (max_step < _STEP_TOLERANCE),
            "best_loss": F.least("loss", "best_loss"),
        }
        for term in self._terms:
            beta = F.col(f"beta_{term}")
            best = F.col(f"best_{term}")
            next_beta = beta - F.col(f"slope_{term}")
            updates[f"beta_{term}"] = F.when(improved, next_beta).otherwise(
                (beta + best) / 2
            )
            updates[f"best_{term}"] = F.when(improved, beta).otherwise(best)
        return updates
