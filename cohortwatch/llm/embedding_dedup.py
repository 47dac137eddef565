"""Find near-duplicate embeddings by exact cosine similarity, using tiles along the principal axes.

Unit vectors are rotated so that the leading dimensions account for most of a dot product. The
remaining dimensions contribute at most the product of their norms, so most pairs are pruned early.
Tiles are range partitions on the first axis; tiles too far apart on it are never compared.
Neither bound causes false negatives. Tiles are written once, and only their ids are joined and
shuffled. Each task emits per-vector link counts and local components instead of individual links,
so a large cluster of near-duplicates is never materialised as pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.components import union_sets, with_min_component_label
from cohortwatch.llm.frames import materialise, with_batch_columns
from cohortwatch.llm.shared_files import read_batches, stage_partitioned
from cohortwatch.llm.vectors import (
    as_matrix,
    group_by_dimension,
    count_by_dimension,
    sum_by_dimension,
    validate_vectors,
)
from cohortwatch.operators.joins import skew_lookup_join
from cohortwatch.operators.windows import row_number, with_windows

DEFAULT_COSINE_THRESHOLD = 0.9
TILE_BYTES = 32 << 20

_BLOCK_ROWS = 512
# The upper bound is checked when the dimensions' cumulative energy reaches each of these fractions.
_ENERGY_FRACTIONS = (0.5, 0.75, 0.9)
# Rounding errors in the rotated coordinates must not prune a pair that the exact test accepts.
_FLOAT_TOLERANCE = 1e-9
_MIN_BAND_WIDTH = 0.01
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Axes:
    """Principal axes as columns, by descending energy, and the prefix lengths at which to prune."""

    rotation: np.ndarray
    stops: list[int]

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> "Axes":
        eigenvalues, rotation = np.linalg.eigh(moments)
        cumulative_energy = np.cumsum(eigenvalues[::-1]) / eigenvalues.sum()
        stops = np.unique(np.searchsorted(cumulative_energy, _ENERGY_FRACTIONS) + 1)
        return cls(rotation[:, ::-1].copy(), stops.tolist())


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector exactly, by a power of two, so its squared norm can't over- or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class BlockComparator:
    """Finds near-duplicate pairs between row blocks of a matrix."""

    def __init__(self, vectors: np.ndarray, axes: Axes, threshold: float):
        self._threshold = threshold
        self._stops = axes.stops
        self._vectors = _rescale_vectors(vectors)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._rotated = self._vectors @ axes.rotation / self._norms[:, None]
        self._suffixes = [
            np.linalg.norm(self._rotated[:, stop:], axis=1) for stop in axes.stops
        ]
        # Append the suffix norm as an extra coordinate, so one matmul gives the first upper bound.
        self._leading = np.column_stack(
            [self._rotated[:, : axes.stops[0]], self._suffixes[0]]
        )

    def links(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, column) index pairs with row < column whose cosine meets the threshold."""
        upper_bounds = self._leading[rows] @ self._leading[columns].T
        if rows[-1] >= columns[0]:
            upper_bounds[rows[:, None] >= columns] = -np.inf

        for step, stop in enumerate(self._stops):
            candidate_mask = upper_bounds >= self._threshold - _FLOAT_TOLERANCE
            row_mask = candidate_mask.any(axis=1)
            if not row_mask.any():
                return rows[:0], columns[:0]
            column_mask = candidate_mask[row_mask].any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            upper_bounds = upper_bounds[np.ix_(row_mask, column_mask)]
            if step + 1 < len(self._stops):
                next_dims = self._rotated[:, stop : self._stops[step + 1]]
                suffix_norms, next_suffix_norms = self._suffixes[step : step + 2]
                upper_bounds += next_dims[rows] @ next_dims[columns].T + np.outer(
                    next_suffix_norms[rows], next_suffix_norms[columns]
                )
                upper_bounds -= np.outer(suffix_norms[rows], suffix_norms[columns])

        dot_products = self._vectors[rows] @ self._vectors[columns].T
        cosines = dot_products / np.outer(self._norms[rows], self._norms[columns])
        row_indices, column_indices = np.nonzero(
            (cosines >= self._threshold) & (rows[:, None] < columns)
        )
        return rows[row_indices], columns[column_indices]


def _split_into_blocks(start: int, end: int) -> list[np.ndarray]:
    return [
        np.arange(offset, min(offset + _BLOCK_ROWS, end))
        for offset in range(start, end, _BLOCK_ROWS)
    ]


def _compare_tiles(
    tiles: list[pa.Table], axes: Axes, threshold: float
) -> pa.RecordBatch:
    """Return each linked node's link count and component root, within one tile or between two."""
    table = pa.concat_tables(tile.sort_by("node") for tile in tiles)
    nodes = table["node"].to_numpy()
    copy_counts = table["copies"].to_numpy()
    comparator = BlockComparator(as_matrix(table["vector"]), axes, threshold)
    row_blocks = _split_into_blocks(0, len(tiles[0]))
    column_blocks = _split_into_blocks(len(nodes) - len(tiles[-1]), len(nodes))

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows in row_blocks:
        for columns in column_blocks:
            if rows[0] < columns[-1]:
                left, right = comparator.links(rows, columns)
                np.add.at(link_counts, left, copy_counts[right])
                np.add.at(link_counts, right, copy_counts[left])
                union_sets(roots, left, right)
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)


def _compute_principal_axes(vectors: DataFrame) -> dict[int, dict]:
    """Compute the ``Axes`` fields of the normalised vectors, keyed by vector dimension."""

    def second_moments(matrix: np.ndarray) -> np.ndarray:
        unit_vectors = _l2_normalise(matrix)
        return unit_vectors.T @ unit_vectors

    return {
        dimension: vars(Axes.from_moments(moments.reshape(dimension, dimension)))
        for dimension, moments in sum_by_dimension(vectors, second_moments).items()
    }


def _assign_tiles(
    vectors: DataFrame, vector_count: int, axes: Broadcast, tile_bytes: int
) -> DataFrame:
    """Assign ``node`` ids in order of first-axis projection (``lead``) and bucket them into tiles."""

    def project(batch: pa.Array) -> tuple[np.ndarray]:
        projections = np.empty(len(batch))
        for row_indices, matrix in group_by_dimension(batch):
            first_axis = axes.value[matrix.shape[1]]["rotation"][:, 0]
            # Unlike a matmul, this gives bit-identical results however the rows are batched.
            projections[row_indices] = (_l2_normalise(matrix) * first_axis).sum(axis=1)
        return (projections,)

    projected_df = with_batch_columns(
        vectors, F.col("vector"), "lead double", lambda: project
    )
    with_length_df = projected_df.withColumn("length", F.size("vector"))
    numbered_df = with_windows(
        with_length_df, [], ["length", "lead", "key"], node=row_number()
    )

    # Each tile is read once per tile pair, so make tiles as large as memory and parallelism allow.
    min_tiles = 2 * math.sqrt(vectors.sparkSession.sparkContext.defaultParallelism)
    max_tile_rows = max(math.ceil(vector_count / min_tiles), _BLOCK_ROWS)
    tile_rows = F.least(
        F.ceil(tile_bytes / (8 * F.col("length"))), F.lit(max_tile_rows)
    )
    return numbered_df.withColumn("tile", F.floor((F.col("node") - 1) / tile_rows))


def _find_candidate_tile_pairs(tiled_df: DataFrame, threshold: float) -> DataFrame:
    """Pair each tile with itself and every later ``partner`` within range on the first axis."""
    max_distance = math.sqrt(max(2 - 2 * threshold, 0) + _FLOAT_TOLERANCE)
    band_width = max(max_distance, _MIN_BAND_WIDTH)
    tile_ranges = tiled_df.groupBy("length", "tile").agg(
        F.min("lead").alias("low"), F.max("lead").alias("high")
    )

    def explode_bands(margin: float, alias: str) -> DataFrame:
        band_bounds = (
            (F.col("low") - margin) / band_width,
            (F.col("high") + margin) / band_width,
        )
        return tile_ranges.withColumn(
            "band", F.explode(F.sequence(*map(F.floor, band_bounds)))
        ).alias(alias)

    gap = F.greatest(
        F.col("other.low") - F.col("own.high"), F.col("own.low") - F.col("other.high")
    )
    return (
        explode_bands(max_distance, "own")
        .join(explode_bands(0.0, "other"), ["length", "band"])
        .filter((gap <= max_distance) & (F.col("own.tile") <= F.col("other.tile")))
        .select("length", "own.tile", F.col("other.tile").alias("partner"))
        .distinct()
    )


def _compare_tile_pairs(
    tiled_df: DataFrame, tiles_dir: str, axes: Broadcast, threshold: float
) -> DataFrame:
    """Run ``_compare_tiles`` on every candidate pair of the tiles staged in ``tiles_dir``."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_pylist()):
            dimension, tile_ids = pair["length"], sorted(
                {pair["tile"], pair["partner"]}
            )
            paths = (
                f"{tiles_dir}/length={dimension}/tile={tile_id}" for tile_id in tile_ids
            )
            tiles = [pa.Table.from_batches(read_batches(path)) for path in paths]
            yield _compare_tiles(tiles, Axes(**axes.value[dimension]), threshold)

    pairs = materialise(
        _find_candidate_tile_pairs(tiled_df, threshold), "tile-partners"
    )
    num_partitions = min(max(pairs.count(), 1), _MAX_TASKS)
    return pairs.repartition(num_partitions).mapInArrow(
        compare_partition, "node bigint, links bigint, root bigint"
    )


def find_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = DEFAULT_COSINE_THRESHOLD,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (minimum connected id) and ``kept`` flag.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``;
    identical vectors are always linked. Vectors that are null, empty, zero or contain a null or
    non-finite value have no links, and vectors of different dimensions are never linked. Repeated
    rows count as ordinary duplicates. Rows with a null id are never kept. Other columns are ignored.
    """
    vector_hash = F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    keyed_df = validate_vectors(embeddings, id_column, vector_column).withColumn(
        "key", vector_hash
    )
    distinct_df = materialise(
        keyed_df.filter(F.col("vector").isNotNull())
        .groupBy("key", "vector")
        .agg(F.min("id").alias("label"), F.count("*").alias("copies")),
        "vectors",
    )
    vector_count = sum(count_by_dimension(distinct_df).values())
    axes = embeddings.sparkSession.sparkContext.broadcast(
        _compute_principal_axes(distinct_df)
    )
    tiled_df, tiles_dir = stage_partitioned(
        _assign_tiles(distinct_df, vector_count, axes, tile_bytes),
        "tiles",
        "length",
        "tile",
    )
    matches_df = materialise(
        _compare_tile_pairs(tiled_df, tiles_dir, axes, threshold), "tile-findings"
    )

    edges_df = matches_df.select(
        F.col("node").alias("left"), F.col("root").alias("right")
    )
    groups_df = (
        with_min_component_label(
            tiled_df.select("node", "key", "label", "copies"), edges_df
        )
        .join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .select(
            "key",
            "smallest",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
    )
    component_id = F.coalesce("smallest", "id")
    return skew_lookup_join(keyed_df.drop("vector"), groups_df, ["key"], ["id"]).select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )
