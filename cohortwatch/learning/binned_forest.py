"""Random forest over binned rows, using one Spark job per level for all trees.

Each block aggregates its bootstrap sample into histograms by tree, node and cell. These are
shuffled by tree, the reduce tasks choose the splits, and only the splits are collected. Only the
smaller child of a split is aggregated: its sibling is derived by subtraction from the parent
histogram, which stays on the executors.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast, StorageLevel, cloudpickle

from cohortwatch.learning.binned_trees import (
    LEAF,
    BinnedTrees,
    Splits,
    Tree,
    find_best_splits,
    summable,
)
from cohortwatch.learning.binning import BinnedRows, Bins, Block
from cohortwatch.learning.block_rows import BlockRows
from cohortwatch.learning.families import Forest

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_GAIN = 1e-12
_MAX_CELLS_PER_TASK = 8_000_000

# Map each 16-bit random number to a row's bootstrap count: Poisson with mean 1, as in MLlib.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_FIRST_NONZERO_INDEX = int(np.count_nonzero(_POISSON_LOOKUP == 0))


def fit_forest(
    rows: BinnedRows,
    label: str,
    label_range: tuple[float, float],
    settings: Forest,
    class_weights: Sequence[float] | None,
) -> BinnedTrees:
    """Fit a random forest on all rows. ``class_weights`` weights the two classes of a 0/1 label."""
    trees = grow_levels(
        rows, Growth.of(rows, label, label_range, settings, class_weights)
    )
    return BinnedTrees(rows.bins, trees)


def grow_levels(rows: BinnedRows, growth: "Growth") -> list[Tree]:
    """Grow all trees level by level until the stopping criteria in ``growth`` are met."""
    sc = rows.blocks.context
    max_level_width = min(
        2 ** (growth.max_depth - 1), 2 * rows.size / (growth.largest_unsplit + 1)
    )
    min_partitions = math.ceil(
        growth.trees * max_level_width * rows.bins.starts[-1] / _MAX_CELLS_PER_TASK
    )
    num_partitions = min(growth.trees, max(sc.defaultParallelism, min_partitions))
    trees = [Tree.root()._replace(rows=np.array([rows.size], float))] * growth.trees
    parent_rdd = None
    with ExitStack() as cleanup:
        while active_trees := {
            tree_id: tuple(tree._replace(value=None, gain=None))
            for tree_id, tree in enumerate(trees)
            if growth.goes_on(tree)
        }:
            broadcast_trees = sc.broadcast(active_trees)
            cleanup.callback(broadcast_trees.destroy)
            histogram_rdd = rows.blocks.flatMap(
                partial(growth.totals, broadcast_trees)
            ).partitionBy(num_partitions, int)
            if parent_rdd:
                histogram_rdd = histogram_rdd.union(parent_rdd).partitionBy(
                    num_partitions, int
                )
            level_rdd = histogram_rdd.mapPartitions(
                partial(growth.splits, broadcast_trees), preservesPartitioning=True
            )
            cleanup.callback(level_rdd.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
            parent_rdd = level_rdd.mapValues(itemgetter(1))
            for tree_id, splits in level_rdd.mapValues(itemgetter(0)).collect():
                trees[tree_id] = trees[tree_id].split(Splits(*splits))
    return [tree._replace(value=tree.value + growth.label_range[0]) for tree in trees]


def _features_per_node(max_features: str, num_slots: int) -> int:
    """Return the number of feature slots sampled per node for any MLlib feature subset strategy."""
    size_by_strategy = {
        "all": num_slots,
        "sqrt": math.sqrt(num_slots),
        "log2": max(1, math.log2(num_slots)),
    }
    size_by_strategy |= dict.fromkeys(["auto", "onethird"], num_slots / 3)
    if max_features.isdigit():
        return min(int(max_features), num_slots)
    return math.ceil(
        size_by_strategy.get(max_features.lower()) or float(max_features) * num_slots
    )


def _weighted_row_stats(
    labels: np.ndarray, draws: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    stats = _POISSON_LOOKUP.take(draws.take(rows, mode="wrap"), mode="wrap").astype(
        complex
    )
    np.multiply(stats.real, labels.take(rows, mode="wrap"), out=stats.imag)
    return stats


def _downcast_if_lossless(histograms: np.ndarray) -> np.ndarray:
    """Downcast histograms to single precision if the conversion is lossless."""
    with np.errstate(over="ignore"):
        downcast = histograms.astype(np.complex64)
    return downcast if np.array_equal(downcast, histograms) else histograms


class Growth(NamedTuple):
    """Forest training state sent to tasks. Labels are offset so that the minimum is zero.

    Level-wise growth does not split nodes with at most ``largest_unsplit`` rows.
    """

    bins: Bins
    size: int
    label: str
    label_range: tuple[float, float]
    class_weights: Sequence[float] | None
    trees: int
    max_depth: float
    min_leaf: int
    slots_per_node: int
    seed: int
    largest_unsplit: int = 0

    @classmethod
    def of(
        cls,
        rows: "BinnedRows",
        label: str,
        label_range: tuple[float, float],
        settings: "Forest",
        class_weights: Sequence[float] | None,
    ) -> "Growth":
        tree_params = settings.trees, settings.max_depth or math.inf, settings.min_leaf
        sampling_params = (
            _features_per_node(settings.max_features, rows.bins.slot_count),
            settings.seed % 2**64,
        )
        return cls(
            rows.bins,
            rows.size,
            label,
            label_range,
            class_weights,
            *tree_params,
            *sampling_params,
        )

    @property
    def tries_all(self) -> bool:
        return self.slots_per_node >= self.bins.slot_count

    def goes_on(self, tree: Tree) -> bool:
        is_splittable = tree.rows[tree.open_nodes] > self.largest_unsplit
        return tree.depth < self.max_depth and is_splittable.any()

    def totals(
        self, broadcast_trees: Broadcast, block: Block
    ) -> Iterator[tuple[int, tuple]]:
        """Yield each tree's smaller-child histograms as a non-empty cell bitmask and its values."""
        rows = BlockRows(self.bins, block[1])
        labels = self.labels(block)
        for tree_id, tree_fields in broadcast_trees.value.items():
            tree = Tree(*tree_fields)
            draws = self._draws(tree_id, block)
            compute_stats = partial(_weighted_row_stats, labels, draws)
            histograms = rows.totals(
                tree, tree.smaller_nodes, compute_stats, draws >= _FIRST_NONZERO_INDEX
            )
            cell_mask = histograms.real > 0
            if 0 < tree.depth == self.max_depth - 1 and not self.tries_all:
                # The last level's histograms are not reused, so keep only the cells sampled by
                # either sibling, plus the first column's cells, which sum to the node totals.
                required_cells = self._tried_cells(tree_id, tree)
                required_cells[:, : self.bins.starts[1]] = True
                cell_mask &= required_cells[::2] | required_cells[1::2]
            yield tree_id, (
                np.packbits(cell_mask),
                _downcast_if_lossless(histograms[cell_mask]),
            )

    def splits(
        self, broadcast_trees: Broadcast, partition: Iterable[tuple]
    ) -> Iterator[tuple[int, tuple]]:
        """Yield each tree's best splits and the parent histograms needed by its next level.

        ``partition`` holds the per-block output of ``totals`` and the previous level's histograms.
        """
        trees = {}
        smaller_histograms = {}
        parent_histograms = {}
        for tree_id, histograms in partition:
            if not isinstance(histograms, tuple):
                parent_histograms[tree_id] = histograms
                continue
            if tree_id not in trees:
                tree = trees[tree_id] = Tree(*broadcast_trees.value[tree_id])
                smaller_histograms[tree_id] = np.zeros(
                    (len(tree.smaller_nodes), self.bins.starts[-1]), complex
                )
            cell_indices = np.flatnonzero(np.unpackbits(histograms[0]).view(bool))
            np.add.at(
                smaller_histograms[tree_id].ravel(),
                cell_indices,
                histograms[1].astype(complex),
            )
        split_params = self.min_leaf, MIN_GAIN, self.class_weights, self.largest_unsplit
        for tree_id, tree in trees.items():
            candidate_histograms = histograms = tree.with_siblings(
                smaller_histograms.pop(tree_id), parent_histograms.pop(tree_id, None)
            )
            if not self.tries_all:
                candidate_histograms = histograms * self._tried_cells(tree_id, tree)
            node_totals = histograms[:, : self.bins.starts[1]].sum(axis=1)
            splits = find_best_splits(
                self.bins, candidate_histograms, node_totals, *split_params
            )
            is_last_level = tree.depth + 1 == self.max_depth
            yield tree_id, (
                tuple(splits),
                None if is_last_level else histograms[splits.cell != LEAF],
            )

    def labels(self, block: Block) -> np.ndarray:
        min_label, max_label = self.label_range
        return summable(
            block[2][self.label].astype(float) - min_label,
            max_label - min_label,
            self.size,
        )

    def times_drawn(self, tree_id: int, block: Block) -> np.ndarray:
        """Return how many times each row of the block appears in a tree's bootstrap sample."""
        return _POISSON_LOOKUP.take(self._draws(tree_id, block))

    def tried_slots(self, num_nodes: int, tree_id: int, *level: int) -> np.ndarray:
        """Return a node-by-slot mask of the features sampled for a level, identical in all tasks."""
        num_slots = self.bins.slot_count
        sample_size = self.slots_per_node
        rng = np.random.default_rng([self.seed, tree_id, 1, *level])
        slot_mask = np.zeros((num_nodes, num_slots), bool)
        node_indices = np.arange(num_nodes)
        # Floyd's algorithm samples without replacement using one draw per sampled slot.
        upper_bounds = np.arange(num_slots - sample_size, num_slots)
        draws = rng.integers(upper_bounds[:, None] + 1, size=(sample_size, num_nodes))
        for upper_bound, draw in zip(upper_bounds, draws, strict=True):
            slot_mask[
                node_indices, np.where(slot_mask[node_indices, draw], upper_bound, draw)
            ] = True
        return slot_mask

    def _tried_cells(self, tree_id: int, tree: Tree) -> np.ndarray:
        return self.tried_slots(tree.open, tree_id, tree.depth).take(
            self.bins.slots, axis=1
        )

    def _draws(self, tree_id: int, block: Block) -> np.ndarray:
        """Generate a 16-bit random number per row, which sets its bootstrap count for the tree."""
        block_id = block[0]
        num_rows = len(block[2][self.label])
        random_words = np.random.PCG64([self.seed, tree_id, 0, block_id]).random_raw(
            math.ceil(num_rows / 4)
        )
        return random_words.astype("<u8", copy=False).view("<u2")[:num_rows]
