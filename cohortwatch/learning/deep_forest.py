"""Random forest of deep trees, stored as a table because its size grows with the training data.

Large nodes are split level by level from histograms, forming a small *top tree*. Rows are then
shuffled by the top-tree leaf they reach, and tasks grow the *subtrees* (``branches``) below, each
from a bounded number of rows. Only the top trees are collected to the driver. Scoring tasks read
the stored subtrees one at a time.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.learning.binned_forest import Growth, grow_levels
from cohortwatch.learning.binned_trees import (
    LEAF,
    BinnedTrees,
    Tree,
    to_arrow_list_array,
    compute_prefix_sums,
)
from cohortwatch.learning.binning import BinnedRows, Bins, Block
from cohortwatch.learning.block_rows import BlockRows
from cohortwatch.learning.branches import Subtree, deduplicate_rows, grow_subtree
from cohortwatch.learning.encoder import COMPACT
from cohortwatch.learning.families import Forest
from cohortwatch.session import new_scratch_path
from cohortwatch.sources.storage import require_artifacts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOST_ROWS_PER_BRANCH = 500_000

# Trees in a group share one shuffled copy of a row when they route it to the same task.
_TREES_PER_GROUP = 10

# Groups are shuffled in waves, capped at this many rows times trees, to bound shuffle disk usage.
_MOST_DRAWS_PER_WAVE = 250_000_000

# Number of rows a scoring task buffers before each scan of the subtree files.
_ROWS_PER_SCORING_BATCH = 500_000

_ARRAY_DTYPES = {"roots": "<i4", "cell": "<i4", "leaf_value": "<f8"}
_SUBTREE_SCHEMA = "group int, tree int, gains array<double>, roots binary, cell binary, leaf_value binary"


@dataclass(frozen=True, eq=False)
class DeepTrees(BinnedTrees):
    """A forest stored as top trees (``trees``) and a subtree table (``branches``) in shared storage.

    A top-tree leaf that is the root of a subtree has the value NaN.
    """

    branches: DataFrame

    def totals(self, tree_counts: Sequence[int]) -> Column:
        bins = self.bins
        top_trees = self._for_scoring(tree_counts[-1])
        files = [re.sub("^s3[an]:", "s3:", uri) for uri in self.branches.inputFiles()]

        @F.arrow_udf("array<double>")
        def sum_tree_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for buffered in _buffer_batches(map(bins.of, batches)):
                binned, inverse = deduplicate_rows(np.hstack(buffered))
                sums = compute_prefix_sums(
                    _iter_tree_scores(bins, top_trees, files, binned), tree_counts
                )
                for batch_idx in np.split(
                    inverse, np.cumsum([x.shape[1] for x in buffered])[:-1]
                ):
                    yield to_arrow_list_array(sums[batch_idx])

        return sum_tree_scores(COMPACT)

    def importances(self, per_tree: bool) -> np.ndarray:
        gains = np.zeros((len(self.trees), self.bins.slot_count))
        for slot_gains, top_tree in zip(gains, self.trees, strict=True):
            is_internal = top_tree.cell != LEAF
            np.add.at(
                slot_gains,
                self.bins.slots[top_tree.cell[is_internal]],
                top_tree.gain[is_internal],
            )
        subtree_gains_df = self.branches.select(
            "tree", F.posexplode("gains").alias("slot", "gain")
        )
        for tree_id, slot, gain in (
            subtree_gains_df.groupBy("tree", "slot").sum("gain").collect()
        ):
            gains[tree_id, slot] += gain
        if per_tree:
            gains = gains[gains.any(axis=1)]
            gains /= gains.sum(axis=1, keepdims=True)
        return gains.sum(axis=0) / (gains.sum() or 1)

    def smallest_leaf(self) -> int:
        raise TypeError(
            "the branches of a deep forest don't record their leaves' sizes"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        super().save(spark, folder)
        _write_subtrees(self.branches, f"{folder}/branches", "error")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DeepTrees":
        """Load a saved forest, copying its subtrees to a scratch path that every task can read."""
        require_artifacts(spark, folder, ["bins", "trees", "branches"])
        top_model = BinnedTrees.load(spark, folder)
        scratch_path = new_scratch_path(spark, "branches")
        _write_subtrees(_read(spark, f"{folder}/branches"), scratch_path, "error")
        return cls(top_model.bins, top_model.trees, _read(spark, scratch_path))


def fit_deep_forest(
    spark: SparkSession,
    rows: BinnedRows,
    label: str,
    label_range: tuple[float, float],
    settings: Forest,
    class_weights: Sequence[float] | None,
) -> DeepTrees:
    """Fit a random forest like ``fit_forest``, but support trees of any depth."""
    growth = Growth.of(rows, label, label_range, settings, class_weights)
    growth = growth._replace(largest_unsplit=_MOST_ROWS_PER_BRANCH)
    top_trees, folder = grow_levels(rows, growth), new_scratch_path(spark, "branches")
    assignments = [
        _assign_leaves_to_subtrees(top_tree, growth.largest_unsplit)
        for top_tree in top_trees
    ]
    groups = [
        {i: (top_trees[i], assignments[i]) for i in tree_ids}
        for tree_ids in _group_trees(len(top_trees))
    ]
    groups_per_wave = max(1, _MOST_DRAWS_PER_WAVE // (rows.size * _TREES_PER_GROUP))
    tasks = max(1, *(int(assignment.max()) + 1 for assignment in assignments))
    for start in range(0, len(groups), groups_per_wave):
        wave = groups[start : start + groups_per_wave]
        keyed_rdd = rows.blocks.flatMap(
            partial(_emit_subtree_rows, growth, wave, tasks)
        )
        shuffled_rdd = keyed_rdd.partitionBy(len(wave) * tasks, int)
        subtrees_rdd = shuffled_rdd.mapPartitionsWithIndex(
            partial(_grow_group_subtrees, growth, wave, tasks)
        )
        _write_subtrees(
            spark.createDataFrame(subtrees_rdd, _SUBTREE_SCHEMA), folder, "append"
        )
        subtrees_rdd.cleanShuffleDependencies()
    top_trees = [
        top_tree._replace(value=np.where(assignment < 0, top_tree.value, np.nan))
        for top_tree, assignment in zip(top_trees, assignments, strict=True)
    ]
    return DeepTrees(rows.bins, top_trees, _read(spark, folder))


def _group_trees(trees: int) -> list[range]:
    starts = range(0, trees, _TREES_PER_GROUP)
    return [range(start, min(start + _TREES_PER_GROUP, trees)) for start in starts]


def _assign_leaves_to_subtrees(top_tree: Tree, max_rows: int) -> np.ndarray:
    """Return the ID of the subtree that each node is a root of, or -1 if it needs no subtree."""
    assignment = np.full(len(top_tree.cell), -1)
    subtree_id = 0
    row_count = 0
    for leaf in top_tree.leaves[top_tree.rows[top_tree.leaves] <= max_rows]:
        if row_count + top_tree.rows[leaf] > max_rows:
            subtree_id, row_count = subtree_id + 1, 0
        assignment[leaf], row_count = subtree_id, row_count + top_tree.rows[leaf]
    return assignment


def _emit_subtree_rows(
    growth: Growth, wave: Sequence[dict], tasks: int, block: Block
) -> Iterator[tuple]:
    """Yield a block's rows and their per-tree sample counts, keyed by tree group and subtree."""
    _, codes, labels_by_name = block
    rows = BlockRows(growth.bins, codes)
    for group_idx, group in enumerate(wave):
        sample_counts = np.array(
            [growth.times_drawn(tree_id, block) for tree_id in group]
        )
        subtree_ids = np.empty(sample_counts.shape, np.min_scalar_type(-tasks))
        for row_subtrees, (top_tree, assignment) in zip(
            subtree_ids, group.values(), strict=True
        ):
            row_subtrees[:] = assignment[top_tree.leaves].take(
                rows.places(top_tree, top_tree.leaves) - 1
            )
        for subtree_id in range(tasks):
            subtree_counts = sample_counts * (subtree_ids == subtree_id)
            if len(selected := np.flatnonzero(subtree_counts.any(axis=0))):
                columns = [
                    column.take(selected)
                    for column in (labels_by_name[growth.label], *codes)
                ]
                yield group_idx * tasks + subtree_id, (
                    subtree_counts.take(selected, axis=1),
                    *columns,
                )


def _grow_group_subtrees(
    growth: Growth,
    wave: Sequence[dict],
    tasks: int,
    task: int,
    received: Iterable[tuple],
) -> Iterator[tuple]:
    """Grow one subtree for each tree in a group and yield them as ``_SUBTREE_SCHEMA`` rows.

    Training rows with identical bins are aggregated first.
    """
    bins = growth.bins
    group = wave[task // tasks]
    subtree_id = task % tasks
    empty_chunk = np.zeros((len(group), 0), np.uint8), *np.zeros(
        (1 + len(bins.packs), 0), np.uint8
    )
    sample_counts, labels, *codes = map(
        np.hstack, zip(empty_chunk, *(chunk for _, chunk in received))
    )
    labels = growth.labels((task, codes, {growth.label: labels}))
    unpacked = np.array(
        [bins.unpack(codes, column) for column in range(len(bins.sizes))]
    )
    binned, inverse = deduplicate_rows(unpacked)
    for counts, (tree_id, (top_tree, assignment)) in zip(
        sample_counts, group.items(), strict=True
    ):
        if not len(roots := np.flatnonzero(assignment == subtree_id)):
            continue
        row_stats = np.bincount(inverse, counts) + 1j * np.bincount(
            inverse, counts * labels
        )
        rows = np.flatnonzero(row_stats.real > 0)
        nodes = np.searchsorted(roots, top_tree.reached(bins, binned, rows))
        sample = binned.take(rows, axis=1), nodes, row_stats.take(rows)
        seed_key = tree_id, top_tree.depth + 1, subtree_id
        cell, leaf_values, gains = grow_subtree(
            growth, seed_key, _compute_node_depths(top_tree)[roots], *sample
        )
        arrays = zip((roots, cell, leaf_values), _ARRAY_DTYPES.values(), strict=True)
        serialised = (array.astype(dtype).tobytes() for array, dtype in arrays)
        yield tree_id // _TREES_PER_GROUP, tree_id, gains.tolist(), *serialised


def _compute_node_depths(tree: Tree) -> np.ndarray:
    depths = np.zeros(len(tree.cell), int)
    for node in np.flatnonzero(tree.cell != LEAF):
        depths[tree.left[node] : tree.left[node] + 2] = depths[node] + 1
    return depths


def _buffer_batches(batches: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        if (row_count := row_count + batch.shape[1]) >= _ROWS_PER_SCORING_BATCH:
            yield buffered
            buffered, row_count = [], 0
    if buffered:
        yield buffered


def _iter_tree_scores(
    bins: Bins, top_trees: Sequence[Tree], files: Sequence[str], binned: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's scores for the rows of ``binned``, in tree order."""
    for group, tree_ids in enumerate(_group_trees(len(top_trees))):
        top_leaves = {
            tree_id: top_trees[tree_id].reached(bins, binned) for tree_id in tree_ids
        }
        scores = {
            tree_id: top_trees[tree_id].value.take(top_leaves[tree_id])
            for tree_id in tree_ids
        }
        for uri in (uri for uri in files if uri.split("/")[-2] == f"group={group}"):
            for tree_id, subtree in _read_subtrees(uri):
                if tree_id in tree_ids:
                    subtree.score(scores[tree_id], bins, binned, top_leaves[tree_id])
        if any(np.isnan(tree_scores).any() for tree_scores in scores.values()):
            raise FileNotFoundError(
                f"branches are missing from the forest's folder group={group}"
            )
        yield from scores.values()


def _read_subtrees(uri: str) -> Iterator[tuple[int, Subtree]]:
    with pq.ParquetFile(uri) as file:
        for batch in file.iter_batches(
            1, columns=["tree", *_ARRAY_DTYPES], use_threads=False
        ):
            (row,) = batch.to_pylist()
            yield row["tree"], Subtree(
                *(
                    np.frombuffer(row[name], dtype)
                    for name, dtype in _ARRAY_DTYPES.items()
                )
            )


def _write_subtrees(branches: DataFrame, folder: str, mode: str) -> None:
    # Cap records per file: a subtree can take megabytes, and readers hold a whole file in memory.
    options = {"compression": "zstd", "maxRecordsPerFile": _TREES_PER_GROUP}
    branches.write.options(**options).partitionBy("group").parquet(folder, mode)


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SUBTREE_SCHEMA).parquet(folder)
