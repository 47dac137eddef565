"""Gradient boosting over binned rows, using at most one Spark aggregation per level of each stage.

Stages follow MLlib: the first fits the labels at full weight, and each later one fits the negative
gradient. Class labels are encoded as -1 or 1, so the stages sum to half the log odds.
Models with the same target are trained in lockstep so that they share aggregations.

A stage's first aggregation groups rows by a few speculative splits that its tree is likely to make.
Levels below those splits then need no further aggregation. Every split is still chosen from exact
histograms of all rows, so a misprediction costs an extra pass but never changes a tree.
"""

import gc
import math
import sys
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle

from cohortwatch.learning.binned_trees import (
    LEAF,
    BinnedTrees,
    Tree,
    find_best_splits,
    compute_child_totals,
    compute_split_gains,
    summable,
)
from cohortwatch.learning.binning import BLOCK_STORAGE_LEVEL, BinnedRows, Bins, Block
from cohortwatch.learning.block_rows import BlockRows
from cohortwatch.learning.families import Boosting, Target
from cohortwatch.learning.merged_rows import COUNT_COLUMN, should_merge_rows, merged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cache cumulative row scores every few stages, and checkpoint less often to truncate lineage.
_STAGES_PER_CACHE, _STAGES_PER_CHECKPOINT = 3, 60
_MAX_HISTOGRAMS_COLLECTED = 256

# Task startup costs more than scanning a block, so each task processes several blocks.
_FEWEST_ROWS_PER_TASK = 100_000
_MOST_BLOCKS_PER_TASK = 8

# Each speculative split doubles a block's histograms, which must stay small relative to its rows.
_MOST_GUESSES, _FEWEST_ROWS_PER_TOTAL = 6, 4

_GC_FREEZE_THRESHOLD = 20_000


class _StageState(NamedTuple):
    """Stage state sent to tasks. The blocks' ``score`` column excludes the ``recent`` stages."""

    bins: Bins
    size: int
    label: str
    is_class: bool
    score: str
    recent: Sequence[Tree]
    is_first: bool
    bound: float

    def amounts(self, rows: BlockRows, columns: dict) -> Callable:
        """Return a function computing ``count + 1j * pseudo-residual sum`` for selected rows."""
        labels = columns[self.label]
        compute_scores = self.scorer(rows, columns)

        def compute_stats(indices: np.ndarray | slice) -> np.ndarray:
            residuals = self._wanted(
                labels[indices].astype(float), compute_scores(indices)
            )
            stats = np.ones(len(residuals), complex)
            stats.imag = summable(residuals, self.bound, self.size)
            return stats

        def compute_merged_stats(indices: np.ndarray | slice) -> np.ndarray:
            # The pseudo-residual is linear in the label, so the mean label gives the mean residual.
            stats = columns[COUNT_COLUMN][indices].astype(complex)
            residuals = self._wanted(
                labels[indices] / stats.real, compute_scores(indices)
            )
            stats.imag = summable(residuals, self.bound, self.size) * stats.real
            return stats

        return compute_merged_stats if COUNT_COLUMN in columns else compute_stats

    def scorer(self, rows: BlockRows, columns: dict) -> Callable:
        """Return a function that sums the predictions of all earlier stages for selected rows."""
        leaf_lookups = [
            (tree.value[tree.leaves], rows.places(tree, tree.leaves) - 1)
            for tree in self.recent
        ]

        def compute_scores(indices: np.ndarray | slice) -> np.ndarray | float:
            cached_scores = (
                columns[self.score][indices] if self.score in columns else 0.0
            )
            return sum(
                (
                    values.take(leaf_indices[indices])
                    for values, leaf_indices in leaf_lookups
                ),
                cached_scores,
            )

        return compute_scores

    def _wanted(self, labels: np.ndarray, scores: np.ndarray | float) -> np.ndarray:
        if not self.is_class:
            return labels if self.is_first else 2 * (labels - scores)
        signs = 2 * labels - 1
        return signs if self.is_first else 2 * (signs - np.tanh(scores))


def _freeze_worker_gc() -> None:
    """Exclude objects already loaded by this process from future garbage collections.

    Python workers run GC after every task, which otherwise takes longer than a short pass.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _compute_speculative_histograms(
    guessed: Sequence[tuple[_StageState, list[int]]], block: Block
) -> list[np.ndarray]:
    """Compute each stage's histograms, grouping rows by their branch at each speculative split."""
    _freeze_worker_gc()
    _, codes, columns = block
    rows = BlockRows(guessed[0][0].bins, codes)
    return [
        rows.crossed_totals(cells, stage.amounts(rows, columns))
        for stage, cells in guessed
    ]


def _compute_histograms(
    growing: Sequence[tuple[_StageState, Tree]], block: Block
) -> list[np.ndarray]:
    """Compute each stage's histograms for the smaller child of each of its tree's latest splits."""
    _, codes, columns = block
    rows = BlockRows(growing[0][0].bins, codes)
    return [
        rows.totals(tree, tree.smaller_nodes, stage.amounts(rows, columns))
        for stage, tree in growing
    ]


def _merge_histograms(
    some: list[np.ndarray], others: list[np.ndarray]
) -> list[np.ndarray]:
    return list(map(np.add, some, others))


def _update_block_scores(stages: Sequence[_StageState], block: Block) -> Block:
    block_id, codes, columns = block
    rows = BlockRows(stages[0].bins, codes)
    label = stages[0].label
    scores = {stage.score: stage.scorer(rows, columns)(slice(None)) for stage in stages}
    return (
        block_id,
        codes,
        {name: columns[name] for name in (label, COUNT_COLUMN) if name in columns}
        | scores,
    )


def fit_boosting(
    rows: BinnedRows,
    target: Target,
    label_range: tuple[float, float],
    configs: Sequence[Boosting],
) -> list[BinnedTrees]:
    """Fit one boosted model per configuration on all rows, weighted equally."""
    max_abs_label = max(map(abs, label_range))
    if not should_merge_rows(rows):
        return _fit_stages(rows, rows.size, target, max_abs_label, configs)
    with merged(rows, target.column, max_abs_label) as merged_rows:
        return _fit_stages(merged_rows, rows.size, target, max_abs_label, configs)


def _fit_stages(
    rows: BinnedRows,
    size: int,
    target: Target,
    max_abs_label: float,
    configs: Sequence[Boosting],
) -> list[BinnedTrees]:
    """Fit all boosting stages. ``size`` is the training row count before any rows were merged."""
    shared_args = rows.bins, size, target.column, target.is_class
    blocks = _coalesce_blocks(rows)
    cached_stage_count = 0
    persisted_rdds = []
    models: dict[Boosting, list[Tree]] = {settings: [] for settings in configs}
    error_bounds = dict.fromkeys(configs, max_abs_label)
    builders = {
        settings: _TreeBuilder(rows.bins, settings, _guess_count(rows))
        for settings in configs
    }
    try:
        for stage_index in range(max(settings.trees for settings in configs)):
            stages = {}
            for model_index, (settings, trees) in enumerate(models.items()):
                if stage_index < settings.trees:
                    bound = 4 if target.is_class else 2 * error_bounds[settings]
                    model_args = (
                        f"_score_{model_index}",
                        trees[cached_stage_count:],
                        stage_index == 0,
                        bound,
                    )
                    stages[settings] = _StageState(*shared_args, *model_args)
            if stage_index - cached_stage_count == _STAGES_PER_CACHE:
                blocks = blocks.map(
                    partial(_update_block_scores, list(stages.values()))
                ).persist(BLOCK_STORAGE_LEVEL)
                persisted_rdds.append(blocks)
                if stage_index % _STAGES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                stages, cached_stage_count = {
                    x: stages[x]._replace(recent=[]) for x in stages
                }, stage_index
            for settings, tree in _grow_stage_trees(blocks, stages, builders).items():
                step_size = (
                    settings.learning_rate
                    if target.is_class
                    else settings.learning_rate / 2
                )
                weighted_tree = tree._replace(
                    value=tree.value * (step_size if stage_index else 1)
                )
                models[settings].append(weighted_tree)
                error_bounds[settings] += np.abs(weighted_tree.value).max()
            if len(persisted_rdds) > 1:
                persisted_rdds.pop(0).unpersist()
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()
    return [BinnedTrees(rows.bins, models[settings]) for settings in configs]


def _coalesce_blocks(rows: BinnedRows) -> RDD:
    parallelism = min(
        rows.blocks.context.defaultParallelism,
        math.ceil(rows.size / _FEWEST_ROWS_PER_TASK),
    )
    num_blocks = rows.blocks.getNumPartitions()
    blocks_per_task = min(math.ceil(num_blocks / parallelism), _MOST_BLOCKS_PER_TASK)
    return (
        rows.blocks.coalesce(math.ceil(num_blocks / blocks_per_task))
        if blocks_per_task > 1
        else rows.blocks
    )


def _guess_count(rows: BinnedRows) -> int:
    cells_per_group = rows.blocks.getNumPartitions() * int(rows.bins.starts[-1])
    max_groups = max(rows.size // (cells_per_group * _FEWEST_ROWS_PER_TOTAL), 1)
    return min(max_groups.bit_length() - 1, _MOST_GUESSES)


class _TreeBuilder:
    """Builds one model's trees from histograms and predicts the top splits of the next tree."""

    def __init__(self, bins: Bins, settings: Boosting, guess_count: int):
        self._bins, self._settings = bins, settings
        self._guess_count = min(guess_count, 3 * (settings.max_depth - 1))
        self._below_root: dict[int, list[int]] = {}
        self._levels: list[np.ndarray] = []
        self.guesses: list[int] = []
        self.tree, self._parents = Tree.root(), None

    @property
    def is_growing(self) -> bool:
        return self.tree.open > 0 and self.tree.depth < self._settings.max_depth

    def begin(self, speculative_histograms: np.ndarray) -> None:
        """Start a new tree and grow it as far as the histograms grouped by ``guesses`` allow."""
        self.tree, self._parents, self._levels = Tree.root(), None, []
        bit_by_cell = {LEAF: 0} | {
            cell: 1 << position for position, cell in enumerate(self.guesses)
        }
        group_ids, nodes = np.arange(len(speculative_histograms)), np.zeros(
            len(speculative_histograms), int
        )
        while self.is_growing and bit_by_cell.keys() >= set(self.tree.cell.tolist()):
            bits = np.array([bit_by_cell[cell] for cell in self.tree.cell.tolist()])
            nodes = self.tree.left[nodes] + ((group_ids & bits[nodes]) > 0)
            self.split(
                np.stack(
                    [
                        speculative_histograms[nodes == node].sum(axis=0)
                        for node in self.tree.smaller_nodes
                    ]
                )
            )

    def split(self, smaller_histograms: np.ndarray) -> None:
        """Split the open nodes, deriving each larger child's histogram by parent subtraction."""
        histograms = self.tree.with_siblings(smaller_histograms, self._parents)
        splits = find_best_splits(
            self._bins,
            histograms,
            self._whole(histograms),
            self._settings.min_leaf or 1,
        )
        self.tree, self._parents = (
            self.tree.split(splits),
            histograms[splits.cell != LEAF],
        )
        self._levels.append(histograms)

    def finish(self) -> Tree:
        """Return the finished tree and pick the next speculative splits from its residuals."""
        if self._guess_count:
            root_cell, *child_cells = self.tree.cell[:3].tolist()
            self._below_root[root_cell] = (
                child_cells if self._settings.max_depth > 2 else []
            )
            residual_histogram = self._left_over()
            child_totals = compute_child_totals(
                self._bins, residual_histogram, self._whole(residual_histogram)
            )
            gains = compute_split_gains(
                *child_totals, self._settings.min_leaf or 1, None
            )[0]
            # Cells with equal gain split the rows the same way, and ties go to the first cell.
            ranked_cells = np.unique(-gains.astype(np.float32), return_index=True)[
                1
            ].tolist()
            candidates = dict.fromkeys(
                [
                    *ranked_cells[:2],
                    *self._below_root.get(ranked_cells[0], []),
                    *ranked_cells,
                ]
            )
            self.guesses = [cell for cell in candidates if cell != LEAF][
                : self._guess_count
            ]
        return self.tree

    def _whole(self, histograms: np.ndarray) -> np.ndarray:
        return histograms[:, : self._bins.starts[1]].sum(axis=1)

    def _left_over(self) -> np.ndarray:
        """Estimate the next tree's root histogram from the deepest available node histograms."""
        tree = self.tree
        bins = self._bins
        histograms = np.concatenate(self._levels)
        residual_histogram = histograms[:1].copy()
        for node, (histogram, cell, left) in enumerate(
            zip(histograms, tree.cell, tree.left)
        ):
            if cell != LEAF and left < len(histograms):
                continue
            predictions = np.full(len(histogram), tree.value[node])
            if cell != LEAF:
                column = bins.columns_of(cell)
                cells = np.arange(bins.starts[column], bins.starts[column + 1])
                goes_right = cells > cell if column < len(bins.cuts) else cells == cell
                predictions[cells] = tree.value[left + goes_right]
            residual_histogram -= (
                1j * self._settings.learning_rate * histogram.real * predictions
            )
        return residual_histogram


def _grow_stage_trees(
    blocks: RDD,
    stages: dict[Boosting, _StageState],
    builders: dict[Boosting, _TreeBuilder],
) -> dict[Boosting, Tree]:
    """Grow the current stage's tree for each model."""
    reduce_on_driver = blocks.getNumPartitions() <= _MAX_HISTOGRAMS_COLLECTED

    def aggregate_histograms(
        histogram_fn: Callable, requests: list[tuple]
    ) -> list[np.ndarray]:
        histogram_rdd = blocks.map(partial(histogram_fn, requests))
        return (
            histogram_rdd.reduce(_merge_histograms)
            if reduce_on_driver
            else histogram_rdd.treeReduce(_merge_histograms)
        )

    speculative_histograms = aggregate_histograms(
        _compute_speculative_histograms,
        [(stages[x], builders[x].guesses) for x in stages],
    )
    for settings, histograms in zip(stages, speculative_histograms, strict=True):
        builders[settings].begin(histograms)
    while growing := [settings for settings in stages if builders[settings].is_growing]:
        level_histograms = aggregate_histograms(
            _compute_histograms, [(stages[x], builders[x].tree) for x in growing]
        )
        for settings, smaller_histograms in zip(growing, level_histograms, strict=True):
            builders[settings].split(smaller_histograms)
    return {settings: builders[settings].finish() for settings in stages}
