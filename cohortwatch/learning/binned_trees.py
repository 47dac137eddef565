"""Decision trees on binned features: tree structure, histogram-based splitting and scoring."""

import math
import sys
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortwatch.learning.binning import MAX_BINS, Bins
from cohortwatch.learning.encoder import COMPACT
from cohortwatch.sources.storage import require_artifacts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1

# Histogram size doubles with every level, so deeper trees can't be grown from histograms alone.
DEEPEST_BINNED_TREE = 12

# Rows are routed through a tree in chunks that fit in the CPU cache.
ROWS_PER_CHUNK = 16_384


class Splits(NamedTuple):
    """Each open node's split ``cell`` (or LEAF), gain, and (node, left, right) means and counts."""

    cell: np.ndarray
    gain: np.ndarray
    means: np.ndarray
    rows: np.ndarray


class Tree(NamedTuple):
    """A decision tree stored as arrays of nodes in level order.

    A node's right child is at index ``left + 1``; a leaf's ``left`` points to itself.
    The last ``open`` nodes are at ``depth`` and may still be split.
    """

    cell: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    depth: int
    open: int

    @classmethod
    def root(cls) -> "Tree":
        return cls(np.array([LEAF]), np.array([0]), *np.zeros((3, 1)), depth=0, open=1)

    @property
    def open_nodes(self) -> np.ndarray:
        return np.arange(len(self.cell) - self.open, len(self.cell))

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.cell == LEAF)

    @property
    def smaller_nodes(self) -> np.ndarray:
        """The node with fewer rows in each pair of open siblings, or the root at depth 0."""
        if not self.depth:
            return self.open_nodes
        left_nodes = self.open_nodes[::2]
        return left_nodes + (self.rows[left_nodes + 1] < self.rows[left_nodes])

    def with_siblings(
        self, smaller_hists: np.ndarray, parent_hists: np.ndarray | None
    ) -> np.ndarray:
        """Return all open nodes' histograms, subtracting ``smaller_nodes`` from their parents."""
        if not self.depth:
            return smaller_hists
        smaller_idx = self.smaller_nodes - self.open_nodes[0]
        histograms = np.empty((self.open, smaller_hists.shape[1]), complex)
        histograms[smaller_idx], histograms[smaller_idx ^ 1] = (
            smaller_hists,
            parent_hists - smaller_hists,
        )
        return histograms

    def split(self, splits: Splits) -> "Tree":
        """Return a new tree with ``splits`` applied to the open nodes."""
        num_closed = len(self.cell) - self.open
        is_split = splits.cell != LEAF
        children = len(self.cell) + np.arange(2 * is_split.sum())
        left = np.concatenate([self.left, children])
        left[num_closed + np.flatnonzero(is_split)] = children[::2]

        def extend_node_stats(existing: np.ndarray, new: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [existing[:num_closed], new[:, 0], new[is_split, 1:].ravel()]
            )

        return Tree(
            np.concatenate(
                [self.cell[:num_closed], splits.cell, np.full(len(children), LEAF)]
            ),
            left,
            extend_node_stats(self.value, splits.means),
            np.concatenate(
                [self.gain[:num_closed], splits.gain, np.zeros(len(children))]
            ),
            extend_node_stats(self.rows, splits.rows),
            self.depth + bool(len(children)),
            len(children),
        )

    def reached(
        self, bins: Bins, binned: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf node reached by each of ``rows`` in ``binned`` (default: all rows)."""
        rows = np.arange(binned.shape[1]) if rows is None else rows
        nodes = np.zeros(len(rows), np.intp)
        column, low, span = decode_split_rules(bins, self.cell)
        offset = column * binned.shape[1]
        flat = binned.ravel()
        for start in range(0, len(rows), ROWS_PER_CHUNK):
            chunk = rows[start : start + ROWS_PER_CHUNK]
            node = 0
            for _ in range(self.depth):
                bin_ids = flat.take(offset.take(node, mode="wrap") + chunk, mode="wrap")
                goes_right = bin_ids - low.take(node, mode="wrap") <= span.take(
                    node, mode="wrap"
                )
                node = self.left.take(node, mode="wrap") + goes_right
            nodes[start : start + ROWS_PER_CHUNK] = node
        return nodes

    def predict(self, bins: Bins, binned: np.ndarray) -> np.ndarray:
        return self.value.take(self.reached(bins, binned))


def decode_split_rules(
    bins: Bins, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's split rule as (column, low, span).

    Bins in ``[low, low + span]`` go right; at a LEAF none do. Subtracting ``low`` is unsigned,
    so lower bins wrap around to values greater than ``span``.
    """
    column = bins.columns_of(cells)
    is_internal = cells != LEAF
    is_numeric = is_internal & (column < len(bins.cuts))
    low = np.where(is_internal, cells - bins.starts[column] + is_numeric, -1).astype(
        bins.dtype
    )
    return column, low, (is_numeric * MAX_BINS).astype(bins.dtype)


def summable(values: np.ndarray, bound: float, rows: int) -> np.ndarray:
    """Quantise values within ``bound`` so that sums of up to ``2 * rows`` terms are exact.

    This keeps splits independent of the order in which block histograms are merged.
    """
    step = 2.0 ** (math.frexp(bound * rows)[1] - 52)
    return np.rint(values / step) * step


def weight_and_mean(
    stats: np.ndarray, class_weights: Sequence[float] | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and weighted mean label for each ``count + 1j * label_sum``."""
    weight, label_sum = stats.real, stats.imag
    if class_weights:
        negative_weight = (weight - label_sum) * class_weights[0]
        label_sum = label_sum * class_weights[1]
        weight = negative_weight + label_sum
    return weight, label_sum / np.where(weight > 0, weight, 1)


def compute_split_gains(
    left: np.ndarray,
    right: np.ndarray,
    min_leaf: int,
    class_weights: Sequence[float] | None,
) -> np.ndarray:
    """Return each split's reduction in squared error, scaled by its node's weight.

    The result is 0 if either child has fewer than ``min_leaf`` rows.
    """
    left_weight, left_mean = weight_and_mean(left, class_weights)
    right_weight, right_mean = weight_and_mean(right, class_weights)
    scaled_gain = left_weight * right_weight * (left_mean - right_mean) ** 2
    return scaled_gain * (np.minimum(left.real, right.real) >= min_leaf)


def compute_child_totals(
    bins: Bins, histograms: np.ndarray, node_totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right child totals of every candidate split, by node and cell."""
    left = node_totals[:, None] - histograms
    for start, end in zip(bins.starts, bins.starts[1 : len(bins.cuts) + 1]):
        left[:, start:end] = histograms[:, start:end].cumsum(axis=1)
    return left, node_totals[:, None] - left


def find_best_splits(
    bins: Bins,
    histograms: np.ndarray,
    node_totals: np.ndarray,
    min_leaf: int,
    min_gain: float = 0.0,
    class_weights: Sequence[float] | None = None,
    max_unsplit_rows: int = 0,
) -> Splits:
    """Find the split that most reduces each node's squared error; ties go to the first cell.

    Histogram cells of feature slots that were not sampled for a node must be zero.
    """
    left, right = compute_child_totals(bins, histograms, node_totals)
    scaled_gain = compute_split_gains(left, right, min_leaf, class_weights)
    best = np.arange(len(node_totals)), scaled_gain.argmax(axis=1)
    split_stats = np.column_stack([node_totals, left[best], right[best]])
    weights, means = weight_and_mean(split_stats, class_weights)
    is_split = (scaled_gain[best] > min_gain * weights[:, 0] ** 2) & (
        node_totals.real > max_unsplit_rows
    )
    gain = np.divide(
        scaled_gain[best], weights[:, 0], out=np.zeros(len(node_totals)), where=is_split
    )
    return Splits(np.where(is_split, best[1], LEAF), gain, means, split_stats.real)


def compute_prefix_sums(
    scores: Iterable[np.ndarray], tree_counts: Sequence[int]
) -> np.ndarray:
    """Sum each row's first ``n`` scores, with one column per ``n`` in ascending ``tree_counts``."""
    running_sums = enumerate(accumulate(scores), start=1)
    return np.column_stack(
        [total for count, total in running_sums if count in tree_counts]
    )


def to_arrow_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a 2-D array to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


@dataclass(frozen=True, eq=False)
class BinnedTrees:
    """A tree ensemble: the trees of a forest, or the pre-weighted stages of a boosted model."""

    bins: Bins
    trees: Sequence[Tree]

    def totals(self, tree_counts: Sequence[int]) -> Column:
        """Return an array column summing the first ``n`` trees' predictions for each count ``n``.

        Expects encoded rows and ascending ``tree_counts``. Supports streaming DataFrames.
        """
        bins = self.bins
        trees = self._for_scoring(tree_counts[-1])

        @F.arrow_udf("array<double>")
        def sum_tree_scores(compact: pa.Array) -> pa.Array:
            binned = bins.of(compact)
            return to_arrow_list_array(
                compute_prefix_sums(
                    (tree.predict(bins, binned) for tree in trees), tree_counts
                )
            )

        return sum_tree_scores(COMPACT)

    def _for_scoring(self, num_trees: int) -> list[Tree]:
        return [tree._replace(gain=None, rows=None) for tree in self.trees[:num_trees]]

    def importances(self, per_tree: bool) -> np.ndarray:
        """Return each one-hot slot's share of the gain; ``per_tree`` weights all trees equally."""
        slots = self.bins.slots
        slot_gains = np.zeros(slots[-1] + 1)
        for tree in self.trees:
            is_internal = tree.cell != LEAF
            scale = tree.gain.sum() if per_tree else 1
            np.add.at(
                slot_gains,
                slots[tree.cell[is_internal]],
                tree.gain[is_internal] / scale,
            )
        return slot_gains / (slot_gains.sum() or 1)

    def smallest_leaf(self) -> int:
        """Return the minimum number of training rows in any leaf."""
        return int(min(tree.rows.min() for tree in self.trees))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the bins and the trees (one row per tree) as Parquet tables."""
        trees = [
            {"number": tree_id, **tree._asdict()}
            for tree_id, tree in enumerate(self.trees)
        ]
        spark.createDataFrame(pa.Table.from_pylist(trees)).write.parquet(
            f"{folder}/trees"
        )
        schema = "cuts array<array<double>>, categories array<int>"
        spark.createDataFrame([asdict(self.bins)], schema).write.parquet(
            f"{folder}/bins"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BinnedTrees":
        """Load an ensemble written by ``save``."""
        require_artifacts(spark, folder, ["bins", "trees"])
        trees_pdf = (
            spark.read.parquet(f"{folder}/trees")
            .toArrow()
            .sort_by("number")
            .to_pandas()
        )
        trees = [
            Tree(*row) for row in trees_pdf[list(Tree._fields)].itertuples(index=False)
        ]
        return cls(Bins(**spark.read.parquet(f"{folder}/bins").first().asDict()), trees)
