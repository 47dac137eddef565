"""Helpers for validating embedding columns, aggregating them and converting them to NumPy."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.errors import SizeLimitError
from cohortwatch.functions.text import column_named
from cohortwatch.llm.frames import limit_arrow_batches

# Every task receives one square matrix per vector dimension; this caps their total at 256 MiB.
MAX_MATRIX_ENTRIES = 1 << 25


def validate_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector``, nulling any vector that isn't fully finite or is all zero."""
    vector = column_named(vector_column)
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    return embeddings.select(
        column_named(id_column).cast("bigint").alias("id"),
        F.when(is_valid, vector).alias("vector"),
    )


def count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """Count vectors by dimension, raising if their matrices would be too large to broadcast."""
    counts = dict(vectors.groupBy(F.size("vector")).count().collect())
    if sum(dim**2 for dim in counts) > MAX_MATRIX_ENTRIES:
        raise SizeLimitError(f"vectors have {len(counts)} lengths, up to {max(counts)}")
    return counts


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more vectors of the same dimension to the rows of a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of the vectors of each dimension in a batch."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, as_matrix(vectors.take(indices))


def sum_by_dimension(
    vectors: DataFrame, aggregate_fn: Callable[[np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum the flattened output of ``aggregate_fn`` over all ``vector`` batches, by dimension.

    Each task computes partial sums over its batches, which Spark then adds element-wise.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in group_by_dimension(batch["vector"]):
                dim = matrix.shape[1]
                totals[dim] = totals.get(dim, 0.0) + aggregate_fn(matrix).ravel()
        for dim, total in totals.items():
            columns = [np.full(len(total), dim), np.arange(len(total)), total]
            yield pa.record_batch(columns, names=["length", "entry", "total"])

    limit_arrow_batches(vectors.sparkSession)
    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "length bigint, entry bigint, total double"
    )
    totals_df = partial_sums.groupBy("length", "entry").agg(
        F.sum("total").alias("total")
    )
    entries = totals_df.toArrow().sort_by("entry")
    dims = entries["length"].to_numpy()
    totals = entries["total"].to_numpy()
    return {int(dim): totals[dims == dim] for dim in np.unique(dims)}
