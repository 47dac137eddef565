"""Approximate nearest neighbour search using randomly rotated one-bit quantization.

Implements RaBitQ (Gao and Long, SIGMOD 2024). Each vector is centred, randomly rotated and
quantized to its sign bits plus two scalars. These give an unbiased estimate of its inner product
with a query, with an error that rarely exceeds a known bound. Exact distances are computed only
for candidates that the bound cannot prune.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.llm.frames import ddl_to_arrow_schema, materialise, with_batch_columns
from cohortwatch.llm.shared_files import read_batches, stage_partitioned
from cohortwatch.llm.vectors import (
    as_matrix,
    group_by_dimension,
    count_by_dimension,
    sum_by_dimension,
    validate_vectors,
)

SHARD_BYTES = 64 << 20

# The error bound in standard deviations; a true neighbour falls outside it under 1% of the time.
CONFIDENCE_MULTIPLIER = 2.4

# Enough queries per task that searching a shard takes far longer than reading it.
_QUERIES_PER_TASK = 2_048
_QUERY_BATCH_SIZE = 32
# Limits how much work must be redone when a task fails.
_SHARDS_PER_TASK = 64
# Candidates per requested neighbour that are scored exactly first, to set the pruning threshold.
_SEEDS_PER_NEIGHBOUR = 8
_FLOAT_TOLERANCE = 1e-9
_RESULT_SCHEMA = "query_id bigint, id bigint, score double"


@dataclass(frozen=True)
class BinaryCodeIndex:
    """Index of valid vectors and their binary codes, with a (centroid, rotation) per dimension.

    ``entries`` has id, vector, ``code`` (one sign bit per component), ``radius`` (distance from
    the centroid) and ``alignment`` (cosine similarity between the rotated vector and its signs).
    It is stored in ``folder``, partitioned by ``length``.
    """

    entries: DataFrame
    folder: str
    bases: Broadcast
    counts: dict[int, int]


class NearestNeighbours(NamedTuple):
    """The running top-k ids and exact distances for one query, nearest first."""

    ids: np.ndarray = np.empty(0, np.int64)
    distances: np.ndarray = np.empty(0)


def _filter_searchable_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return validate_vectors(embeddings, id_column, vector_column).dropna()


def _random_rotation(dim: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def quantize_vectors(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the packed sign bits, radius and alignment of centred, rotated vectors."""
    radius = np.linalg.norm(rotated, axis=1)
    sign_projection = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    alignment = np.divide(
        sign_projection, radius, out=np.ones_like(radius), where=radius > 0
    )
    return np.packbits(rotated > 0, axis=1), radius, alignment


def build_index(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 42,
) -> BinaryCodeIndex:
    """Quantize the vectors relative to their centroid and write the index to shared storage.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a
    null or non-finite value. Entries are deduplicated on (id, vector). Other columns are ignored.
    """
    vectors = _filter_searchable_vectors(embeddings, id_column, vector_column)
    counts = count_by_dimension(vectors)
    totals = sum_by_dimension(vectors, lambda matrix: matrix.sum(axis=0))
    bases = embeddings.sparkSession.sparkContext.broadcast(
        {
            dim: (totals[dim] / counts[dim], _random_rotation(dim, seed))
            for dim in counts
        }
    )

    def encode(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes, (radius, alignment) = np.empty(len(batch), object), np.empty(
            (2, len(batch))
        )
        for indices, matrix in group_by_dimension(batch):
            centroid, rotation = bases.value[matrix.shape[1]]
            signs, radius[indices], alignment[indices] = quantize_vectors(
                (matrix - centroid) @ rotation
            )
            codes[indices] = np.fromiter(map(bytes, signs), object)
        return codes, radius, alignment

    output_schema = "code binary, radius double, alignment double"
    entries = with_batch_columns(
        vectors.distinct(), F.col("vector"), output_schema, lambda: encode
    )
    staged_df, folder = stage_partitioned(
        entries.withColumn("length", F.size("vector")), "codes", "length"
    )
    return BinaryCodeIndex(staged_df, folder, bases, counts)


class Shard:
    """An in-memory batch of index entries of one dimension, searched within a task."""

    def __init__(self, entries: pa.RecordBatch | pa.Table, confidence: float):
        self.ids = entries["id"].to_numpy()
        self._vectors = as_matrix(entries["vector"])
        dim = self._vectors.shape[1]
        radius = entries["radius"].to_numpy()
        alignment = entries["alignment"].to_numpy()
        packed = np.frombuffer(b"".join(entries["code"].to_pylist()), np.uint8)
        bits = np.unpackbits(packed.reshape(len(entries), -1), axis=1, count=dim)
        scale = (radius / (alignment * math.sqrt(dim)))[:, None]
        self._corrected_signs = np.where(bits, scale, -scale)
        self._squares = radius**2
        error_std = np.sqrt(np.maximum(alignment**-2 - 1, 0) / max(dim - 1, 1))
        self._errors = radius * (confidence * error_std + _FLOAT_TOLERANCE)

    def estimate(self, rotated_queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate each query-entry squared distance and its lower bound from the codes alone."""
        radius = np.linalg.norm(rotated_queries, axis=1, keepdims=True)
        sq_distances = (
            self._squares + radius**2 - 2 * rotated_queries @ self._corrected_signs.T
        )
        return sq_distances, sq_distances - 2 * radius * self._errors

    def rerank(
        self,
        top_k: NearestNeighbours,
        query_id: int,
        query: np.ndarray,
        estimates: np.ndarray,
        lower_bounds: np.ndarray,
        k: int,
    ) -> NearestNeighbours:
        """Merge ``top_k`` with the exact distances of entries the lower bounds cannot prune."""

        def exact_distances(indices: np.ndarray) -> np.ndarray:
            return np.sqrt(np.square(self._vectors[indices] - query).sum(axis=1))

        threshold = top_k.distances[-1] if len(top_k.ids) == k else np.inf
        # Negate the comparison so that a bound that overflowed to NaN prunes nothing.
        candidates = np.flatnonzero(~(lower_bounds > threshold**2))
        candidates = candidates[self.ids[candidates] != query_id]
        num_seeds = _SEEDS_PER_NEIGHBOUR * k
        if len(candidates) > num_seeds:
            seeds = np.argpartition(estimates[candidates], num_seeds)[:num_seeds]
            threshold = np.partition(exact_distances(candidates[seeds]), k - 1)[k - 1]
            keep_mask = ~(lower_bounds[candidates] > threshold**2)
            keep_mask[seeds] = True
            candidates = candidates[keep_mask]
        ids = np.concatenate([top_k.ids, self.ids[candidates]])
        distances = np.concatenate([top_k.distances, exact_distances(candidates)])
        nearest = np.lexsort((ids, distances))[:k]
        return NearestNeighbours(ids[nearest], distances[nearest])


def _plan_search_partitions(
    index: BinaryCodeIndex, num_queries: int, shard_bytes: int
) -> tuple[int, int]:
    """Return the number of query blocks and the number of splits of the index files."""
    num_cores = index.entries.sparkSession.sparkContext.defaultParallelism
    num_shards = (
        sum(8 * dim * count for dim, count in index.counts.items()) / shard_bytes
    )
    num_blocks = max(math.ceil(num_queries / _QUERIES_PER_TASK), 1)
    # Pruning works best over many shards, so don't shrink a split below one shard to fill cores.
    num_splits = math.ceil(
        max(min(num_cores / num_blocks, num_shards), num_shards / _SHARDS_PER_TASK)
    )
    num_splits = max(min(num_splits, len(index.entries.inputFiles())), 1)
    return max(num_blocks, math.ceil(num_cores / num_splits)), num_splits


def nearest_neighbours(
    index: BinaryCodeIndex,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    confidence: float = CONFIDENCE_MULTIPLIER,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each query's approximate top ``k``: query_id, rank, neighbour id and exact ``score``.

    The score is Euclidean distance in double precision, with ties broken by the smaller id. A
    query is compared with all entries of its dimension except those with its own id, and returns
    fewer rows if too few exist. Queries are filtered and deduplicated as in ``build_index``.

    The index is not shuffled. Each task searches one split of the index files for one block of
    queries, ``shard_bytes`` at a time, using its running top-k to prune later shards. Both sides
    include the id in their partitioning key, so duplicate vectors don't cause skew.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries = materialise(
        _filter_searchable_vectors(queries, id_column, vector_column).distinct(),
        "queries",
    )
    num_blocks, num_splits = _plan_search_partitions(
        index, valid_queries.count(), shard_bytes
    )
    folder = index.folder
    bases = index.bases
    schema = ddl_to_arrow_schema(_RESULT_SCHEMA)

    def search(block: pa.Table) -> pa.Table:
        query_ids = block["id"].to_numpy()
        vectors = as_matrix(block["vector"])
        dim = vectors.shape[1]
        split_index = block["task"][0].as_py() % num_splits
        centroid, rotation = bases.value[dim]
        rotated = (vectors - centroid) @ rotation
        results = [NearestNeighbours()] * len(block)
        shard_rows = math.ceil(shard_bytes / (8 * dim))
        for entries in read_batches(
            f"{folder}/length={dim}", shard_rows, split_index, num_splits
        ):
            shard = Shard(entries, confidence)
            for start in range(0, len(block), _QUERY_BATCH_SIZE):
                batch = slice(start, start + _QUERY_BATCH_SIZE)
                rerank_args = (
                    results[batch],
                    query_ids[batch],
                    vectors[batch],
                    *shard.estimate(rotated[batch]),
                )
                results[batch] = [
                    shard.rerank(*args, k) for args in zip(*rerank_args, strict=True)
                ]
        repeated_query_ids = np.repeat(query_ids, [len(top_k.ids) for top_k in results])
        return pa.table(
            [repeated_query_ids, *map(np.concatenate, zip(*results))], schema=schema
        )

    first_task = F.pmod(F.hash("id", "vector"), F.lit(num_blocks)) * num_splits
    candidates = (
        valid_queries.withColumn("length", F.size("vector"))
        .filter(F.col("length").isin(list(index.counts)))
        .withColumn(
            "task", F.explode(F.sequence(first_task, first_task + num_splits - 1))
        )
        # These partitions are small but compute-heavy, so Spark must not coalesce them.
        .repartitionById(num_blocks * num_splits, "task")
        .groupBy("task", "length")
        .applyInArrow(search, _RESULT_SCHEMA)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    ranked = candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
