"""Logistic regression for large tables, using one Spark aggregation per Newton step.

MLlib caches a one-hot vector per row for every fit and makes a pass for each of its many small
steps. Here each categorical feature is a single index, all fits share the cached rows, and the
same objective converges in about ten passes. Only the loss, gradient and Hessian are collected.
"""

import json
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.errors import UntrainableDataError
from cohortwatch.learning.binning import BLOCK_STORAGE_LEVEL
from cohortwatch.learning.encoder import COMPACT
from cohortwatch.learning.families import Logistic
from cohortwatch.sources.storage import read_text, require_artifacts, write_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Hessian grows quadratically with the number of slots, so wider models fall back to MLlib.
MOST_NEWTON_SLOTS = 1_024

_MAX_VALUES_COLLECTED = 8_000_000
_MODEL_FILE = "coefficients.json"

# Relative loss increase attributable to floating-point summation order alone.
_LOSS_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A logistic model with one coefficient per slot.

    ``categories`` holds the cardinality of each categorical feature.
    """

    intercept: float
    coefficients: list[float]
    categories: list[int]

    def probability(self) -> Column:
        """Return the positive-class probability of encoded rows. Unseen categories contribute 0."""
        num_numeric = len(self.coefficients) - sum(self.categories)
        compact = F.col(COMPACT)
        terms = [
            compact[i] * weight
            for i, weight in enumerate(self.coefficients[:num_numeric])
        ]
        for i, slots in enumerate(
            _category_slices(num_numeric, self.categories), start=num_numeric
        ):
            terms.append(
                F.lit([*self.coefficients[slots], 0.0])[compact[i].cast("int")]
            )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON file under ``path``."""
        write_text(spark, f"{path}/{_MODEL_FILE}", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        require_artifacts(spark, path, [_MODEL_FILE])
        return cls(**json.loads(read_text(spark, f"{path}/{_MODEL_FILE}")))


@dataclass(frozen=True)
class CompactRows:
    """Training rows stored as small columnar batches.

    Each element of ``runs`` holds numeric features, category indices and labels keyed by name.
    """

    runs: RDD
    numbers: int
    categories: list[int]

    @classmethod
    def store(
        cls,
        encoded: DataFrame,
        num_numeric: int,
        categories: list[int],
        labels: Sequence[str],
    ) -> "CompactRows":
        """Cache encoded rows with their 0/1 labels."""
        index_dtype = np.min_scalar_type(max(categories, default=0))

        def serialise_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = (
                    batch[0]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, num_numeric + len(categories))
                    .T
                )
                labels_by_name = {
                    name: batch[name].to_numpy().astype(np.uint8) for name in labels
                }
                run = (
                    values[:num_numeric].copy(),
                    values[num_numeric:].astype(index_dtype, order="C"),
                    labels_by_name,
                )
                yield pa.record_batch({"run": [pickle.dumps(run)]})

        serialised = encoded.select(COMPACT, *labels).mapInArrow(
            serialise_batches, "run binary"
        )
        runs = serialised.rdd.map(lambda row: pickle.loads(row.run))
        return cls(runs.persist(BLOCK_STORAGE_LEVEL), num_numeric, categories)


def _category_slices(offset: int, categories: Sequence[int]) -> list[slice]:
    return [
        slice(*bounds) for bounds in pairwise(accumulate(categories, initial=offset))
    ]


def _derivatives(
    point: np.ndarray,
    categories: list[int],
    label: str,
    weights: np.ndarray,
    runs: Iterable[tuple],
) -> Iterator[np.ndarray]:
    """Yield a partition's weighted log loss, gradient and Hessian upper triangle as one array.

    ``point`` is the coefficient vector, with the intercept at index 0.
    """
    loss = 0.0
    gradient = np.zeros(len(point))
    hessian = np.zeros((len(point), len(point)))
    num_dense = len(point) - sum(categories)
    for numeric, indices, labels_by_name in runs:
        labels = labels_by_name[label]
        inputs = np.vstack([np.ones(len(labels)), numeric])
        columns = list(
            zip(
                indices.astype(np.intp),
                categories,
                _category_slices(num_dense, categories),
            )
        )
        margin = sum(
            (point[slots].take(x) for x, _, slots in columns),
            point[:num_dense] @ inputs,
        )
        weight = weights.take(labels)
        exp_neg_abs = np.exp(-np.abs(margin))
        residual = weight * (
            np.where(margin > 0, 1, exp_neg_abs) / (1 + exp_neg_abs) - labels
        )
        weighted_inputs = inputs * (weight * exp_neg_abs / (1 + exp_neg_abs) ** 2)
        loss += weight @ (
            np.maximum(margin, 0) - labels * margin + np.log1p(exp_neg_abs)
        )
        gradient[:num_dense] += inputs @ residual
        hessian[:num_dense, :num_dense] += weighted_inputs @ inputs.T
        for i, (codes, size, slots) in enumerate(columns):
            gradient[slots] += np.bincount(codes, residual, size)
            category_sums = np.stack(
                [np.bincount(codes, row, size) for row in weighted_inputs]
            )
            hessian[:num_dense, slots] += category_sums
            hessian[slots, slots][np.diag_indices(size)] += category_sums[0]
            for other_codes, other_size, other_slots in columns[i + 1 :]:
                pair_sums = np.bincount(
                    codes * other_size + other_codes,
                    weighted_inputs[0],
                    size * other_size,
                )
                hessian[slots, other_slots] += pair_sums.reshape(size, other_size)
    yield np.concatenate([[loss], gradient, hessian[np.triu_indices(len(point))]])


def fit_logistic(
    rows: CompactRows,
    label: str,
    settings: Logistic,
    class_weights: Sequence[float] | None,
) -> tuple[LinearModel, bool]:
    """Fit with Newton's method and return the model and whether it converged.

    A step that increases the loss is halved (backtracking).
    """
    num_terms = 1 + rows.numbers + sum(rows.categories)
    weights = settings.c * np.array(class_weights or [1.0, 1.0])
    penalty_mask = np.arange(num_terms) > 0
    fits_on_driver = (
        rows.runs.getNumPartitions() * num_terms**2 <= _MAX_VALUES_COLLECTED
    )
    point = best_point = np.zeros(num_terms)
    best_loss, converged = np.inf, False
    for _ in range(settings.max_iterations):
        compute_derivatives = partial(
            _derivatives, point, rows.categories, label, weights
        )
        partial_sums = rows.runs.mapPartitions(compute_derivatives)
        sums = (
            partial_sums.reduce(np.add)
            if fits_on_driver
            else partial_sums.treeReduce(np.add)
        )
        if not np.isfinite(sums).all():
            raise UntrainableDataError(
                "a feature of the rows to be fitted is not a finite number"
            )
        loss = sums[0] + point[1:] @ point[1:] / 2
        if loss > best_loss * (1 + _LOSS_TOLERANCE):
            point = (point + best_point) / 2
            continue
        gradient = sums[1 : num_terms + 1] + point * penalty_mask
        hessian_upper = np.zeros((num_terms, num_terms))
        hessian_upper[np.triu_indices(num_terms)] = sums[num_terms + 1 :]
        step = np.linalg.solve(
            hessian_upper + np.triu(hessian_upper, 1).T + np.diag(penalty_mask),
            gradient,
        )
        best_point = point
        best_loss = loss
        point = point - step
        if converged := bool(gradient @ step <= settings.tolerance * loss):
            best_point = point
            break
    return (
        LinearModel(float(best_point[0]), best_point[1:].tolist(), rows.categories),
        converged,
    )
