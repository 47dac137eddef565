"""Subtrees of a deep tree, each grown locally by the task that holds its root nodes' rows."""

import sys
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from cohortwatch.learning.binned_forest import MIN_GAIN, Growth
from cohortwatch.learning.binned_trees import (
    LEAF,
    compute_split_gains,
    decode_split_rules,
    weight_and_mean,
)
from cohortwatch.learning.binning import Bins

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of levels to traverse before filtering out rows that have reached a leaf.
_LEVELS_PER_SWEEP = 4

# Above this many possible keys per row, sorting the keys is cheaper than a dense lookup table.
_MAX_KEYS_PER_ROW = 128


class Subtree(NamedTuple):
    """The nodes from ``roots`` (leaves of the top tree) down, in level order, with leaf values."""

    roots: np.ndarray
    cell: np.ndarray
    leaf_value: np.ndarray

    def score(
        self, scores: np.ndarray, bins: Bins, binned: np.ndarray, top_leaves: np.ndarray
    ) -> None:
        """Update ``scores`` in place for rows whose leaf in the top tree is one of ``roots``."""
        is_internal = self.cell != LEAF
        evaluator = _SplitEvaluator(bins, binned)
        cumulative_splits = np.cumsum(is_internal)
        left = np.where(
            is_internal,
            2 * cumulative_splits + (len(self.roots) - 2),
            np.arange(len(is_internal)),
        )
        rows = np.flatnonzero(np.isin(top_leaves, self.roots))
        nodes = np.searchsorted(self.roots, top_leaves.take(rows))
        while len(rows):
            for _ in range(_LEVELS_PER_SWEEP):
                cells = self.cell.take(nodes).astype(np.intp)
                nodes = left.take(nodes) + evaluator.goes_right(rows, cells)
            is_active = is_internal.take(nodes)
            done = np.flatnonzero(~is_active)
            active = np.flatnonzero(is_active)
            leaves = nodes.take(done)
            scores[rows.take(done)] = self.leaf_value.take(
                leaves - cumulative_splits.take(leaves)
            )
            rows = rows.take(active)
            nodes = nodes.take(active)


class _SplitEvaluator:
    """Evaluates splits on rows of ``binned``, given one split cell per row."""

    def __init__(self, bins: Bins, binned: np.ndarray):
        column, self.low, self.span = decode_split_rules(
            bins, np.append(np.arange(bins.starts[-1]), LEAF)
        )
        self.offset = column * binned.shape[1]
        self.flat = binned.ravel()

    def goes_right(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        bin_ids = self.flat.take(self.offset.take(cells) + rows)
        return bin_ids - self.low.take(cells) <= self.span.take(cells)


def deduplicate_rows(binned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``binned`` and each original row's index among them."""
    order = np.lexsort(binned)
    sorted_rows = binned.take(order, axis=1)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (sorted_rows[:, 1:] != sorted_rows[:, :-1]).any(axis=0)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_rows.compress(is_first, axis=1), inverse


def grow_subtree(
    growth: Growth,
    seed_key: Sequence[int],
    depths: np.ndarray,
    binned: np.ndarray,
    nodes: np.ndarray,
    row_stats: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fully grow the roots at ``depths``; return node cells, leaf values and gain per slot.

    ``nodes`` gives the root at which each row of ``binned`` starts. Splits match those of
    ``find_best_splits``, but only non-empty cells are evaluated, since deep nodes have few rows.
    """
    bins = growth.bins
    rows = np.arange(len(nodes))
    evaluator = _SplitEvaluator(growth.bins, binned)
    cells = []
    leaf_values = []
    gains = np.zeros(bins.starts[-1])
    for level in count():
        node_totals = _sums(nodes, row_stats, len(depths))
        slot_mask = (
            None
            if growth.tries_all
            else growth.tried_slots(len(depths), *seed_key, level)
        )
        cell, scaled_gain = _find_best_cells(
            growth, binned.take(rows, axis=1), nodes, row_stats, node_totals, slot_mask
        )
        weight, mean = weight_and_mean(node_totals, growth.class_weights)
        is_split = (scaled_gain > MIN_GAIN * weight**2) & (depths < growth.max_depth)
        cells.append(np.where(is_split, cell, LEAF))
        leaf_values.append(mean[~is_split] + growth.label_range[0])
        np.add.at(gains, cell[is_split], scaled_gain[is_split] / weight[is_split])
        if not is_split.any():
            return (
                np.concatenate(cells),
                np.concatenate(leaf_values),
                np.bincount(bins.slots, gains),
            )
        if not is_split.all():
            active = np.flatnonzero(is_split.take(nodes))
            rows = rows.take(active)
            nodes = nodes.take(active)
            row_stats = row_stats.take(active)
        nodes = (2 * np.cumsum(is_split) - 2).take(nodes) + evaluator.goes_right(
            rows, cell.take(nodes)
        )
        depths = np.repeat(depths[is_split] + 1, 2)


def _find_best_cells(
    growth: Growth,
    binned: np.ndarray,
    nodes: np.ndarray,
    row_stats: np.ndarray,
    node_totals: np.ndarray,
    slot_mask: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split cell and its scaled gain; ties go to the first cell."""
    bins = growth.bins
    best_gain = np.zeros(len(node_totals))
    candidates = []
    for column, (bin_ids, size) in enumerate(zip(binned, bins.sizes, strict=True)):
        is_numeric = column < len(bins.cuts)
        slot = bins.slots[bins.starts[column]]
        selected = slice(None)
        selected_totals = node_totals
        if slot_mask is not None and is_numeric:
            selected = np.flatnonzero(slot_mask[:, slot].take(nodes))
            selected_totals = node_totals * slot_mask[:, slot]
        elif slot_mask is not None:
            selected = np.flatnonzero(
                slot_mask.ravel()[slot:].take(nodes * bins.slot_count + bin_ids)
            )
        keys = nodes[selected] * size + bin_ids[selected]
        unique_keys, totals = _sum_by_key(
            keys, row_stats[selected], len(node_totals) * size
        )
        node = unique_keys // size
        parent_totals = node_totals.take(node)
        if is_numeric:
            left = totals.cumsum() - (selected_totals.cumsum() - selected_totals).take(
                node
            )
        else:
            left = parent_totals - totals
        scaled_gain = compute_split_gains(
            left, parent_totals - left, growth.min_leaf, growth.class_weights
        )
        np.maximum.at(best_gain, node, scaled_gain)
        candidates.append((unique_keys, node, scaled_gain))
    best_cell = np.full(len(node_totals), bins.starts[-1] - 1)
    for (unique_keys, node, scaled_gain), size, start in zip(
        candidates, bins.sizes, bins.starts
    ):
        best_idx = np.flatnonzero(scaled_gain == best_gain.take(node))
        best_nodes = node.take(best_idx)
        np.minimum.at(
            best_cell,
            best_nodes,
            unique_keys.take(best_idx) - best_nodes * size + start,
        )
    return best_cell, best_gain


def _sums(keys: np.ndarray, row_stats: np.ndarray, num_keys: int) -> np.ndarray:
    sums = np.zeros(num_keys, complex)
    np.add.at(sums, keys, row_stats)
    return sums


def _sum_by_key(
    keys: np.ndarray, row_stats: np.ndarray, num_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed statistics; keys are below ``num_keys``."""
    if num_keys <= len(keys):
        sums = _sums(keys, row_stats, num_keys)
        unique_keys = np.flatnonzero(sums.real > 0)
        return unique_keys, sums.take(unique_keys)
    if num_keys <= _MAX_KEYS_PER_ROW * len(keys):
        is_present = np.zeros(num_keys, bool)
        key_to_index = np.empty(num_keys, np.int32)
        is_present[keys] = True
        unique_keys = np.flatnonzero(is_present)
        key_to_index[unique_keys] = np.arange(len(unique_keys), dtype=np.int32)
        inverse = key_to_index.take(keys)
    else:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, _sums(inverse, row_stats, len(unique_keys))
