"""Compare block histograms with row-by-row aggregation on synthetic binned data."""

from types import SimpleNamespace

import numpy as np

from cohortwatch.learning.binned_forest import Growth
from cohortwatch.learning.binned_trees import LEAF, Splits, Tree
from cohortwatch.learning.binning import Bins
from cohortwatch.learning.block_rows import BlockRows

NUM_ROWS = 20_003
BINS = Bins([list(range(31)), list(range(4))], [3, 300])
BINNED = np.random.default_rng(1).integers(
    np.array(BINS.sizes)[:, None], size=(4, NUM_ROWS)
)
BINNED = BINNED.astype(BINS.dtype)
LABELS = (BINNED[0] // 4 + 3 * (BINNED[2] == 1) + BINNED[3] % 7).astype(np.uint8)
BLOCK = 0, BINS.pack(BINNED), {"y": LABELS}
GROWTH = Growth(
    BINS, NUM_ROWS, "y", (0, 16), None, 1, 6, min_leaf=1, slots_per_node=100, seed=7
)


def grow_tree_levels(growth):
    """Yield the current tree, block histograms, next level's parent histograms and splits."""
    tree, parent_hists = Tree.root(), None
    for _ in range(growth.max_depth):
        broadcast = SimpleNamespace(value={0: tuple(tree)})
        [(_, block_hists)] = growth.totals(broadcast, BLOCK)
        [(_, (splits, parent_hists))] = growth.splits(
            broadcast, [(0, block_hists), (0, parent_hists)]
        )
        yield tree, block_hists, parent_hists, Splits(*splits)
        tree = tree.split(Splits(*splits))


def test_histogram_subtraction_matches_full_aggregation():
    weights = GROWTH.times_drawn(0, BLOCK).astype(float)
    for tree, block_hists, parent_hists, splits in list(grow_tree_levels(GROWTH))[1:-1]:
        leaf_ids = tree.reached(BINS, BINNED)
        leaf_positions = BlockRows(BINS, BLOCK[1]).places(tree, tree.leaves)
        np.testing.assert_array_equal(tree.leaves[leaf_positions - 1], leaf_ids)
        expected = np.zeros((len(tree.cell), BINS.starts[-1]), complex)
        for offset, bin_ids in zip(BINS.starts, BINNED):
            np.add.at(
                expected, (leaf_ids, offset + bin_ids), weights + 1j * weights * LABELS
            )
        np.testing.assert_array_equal(
            parent_hists, expected[tree.open_nodes[splits.cell != LEAF]]
        )
        assert block_hists[1].real.sum() / len(BINNED) <= weights.sum() / 2


def test_last_level_emits_smaller_histograms_with_same_splits():
    growth = GROWTH._replace(slots_per_node=60)
    *_, (_, last_hists, _, last_splits) = grow_tree_levels(growth._replace(max_depth=5))
    *_, (_, hists, _, splits), _ = grow_tree_levels(growth)
    assert (splits.cell != LEAF).any() and last_hists[1].nbytes < 0.7 * hists[1].nbytes
    np.testing.assert_array_equal(last_splits.cell, splits.cell)
    np.testing.assert_array_equal(last_splits.means, splits.means)
