"""Per-task work in a training pass: route a block's rows through a tree and build histograms."""

import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import cloudpickle

from cohortwatch.learning.binned_trees import LEAF, ROWS_PER_CHUNK, Tree
from cohortwatch.learning.binning import MAX_CODES_PER_PACK, Bins, build_unpack_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BlockRows:
    """A block's packed rows. Each split is evaluated once and cached as a bitmask over the rows."""

    def __init__(self, bins: Bins, codes: Sequence[np.ndarray]):
        self._bins = bins
        self._codes = codes
        self.size = len(codes[0])
        self._columns: dict[int, np.ndarray] = {}
        self._right_of: dict[int, np.ndarray] = {}
        column_cells = np.split(np.arange(bins.starts[-1]), bins.starts[1:-1])
        self._packs = [
            (
                math.prod(sizes),
                np.concatenate([column_cells[x] for x in columns]),
                _build_code_cell_matrix(sizes),
            )
            for columns, sizes in bins.packs
        ]

    def places(self, tree: Tree, leaves: np.ndarray) -> np.ndarray:
        """Return the 1-based position of each row's leaf in ``leaves``, or 0 if it is not there."""
        leaf_positions = {
            leaf: position for position, leaf in enumerate(leaves.tolist(), start=1)
        }
        cell = tree.cell.tolist()
        left = tree.left.tolist()
        all_rows_mask = np.full(math.ceil(self.size / 8), 255, np.uint8)
        bit_planes = [
            np.zeros_like(all_rows_mask) for _ in range(len(leaves).bit_length())
        ]
        stack = [(0, all_rows_mask)]
        while stack:
            node, node_mask = stack.pop()
            if cell[node] != LEAF:
                right_mask = node_mask & self._goes_right(cell[node])
                stack += [
                    (left[node], node_mask ^ right_mask),
                    (left[node] + 1, right_mask),
                ]
            elif position := leaf_positions.get(node):
                for bit, plane in enumerate(bit_planes):
                    if position >> bit & 1:
                        plane |= node_mask
        positions = np.zeros(self.size, np.min_scalar_type(len(leaves)))
        for plane in reversed(bit_planes):
            positions += positions
            positions += np.unpackbits(plane, count=self.size)
        return positions

    def totals(
        self,
        tree: Tree,
        nodes: np.ndarray,
        get_row_stats: Callable[[np.ndarray], np.ndarray],
        sample_mask: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build a histogram for each given open node from rows in ``sample_mask`` (default: all).

        Statistics are encoded as ``count + 1j * label_sum``, so one addition accumulates both.
        """
        positions = self.places(tree, nodes)
        rows = np.flatnonzero(
            positions > 0 if sample_mask is None else (positions > 0) & sample_mask
        )
        group_ids = positions.take(rows, mode="wrap").astype(np.intp) - 1
        return self._summed(rows, group_ids, len(nodes), get_row_stats)

    def crossed_totals(
        self, cells: Sequence[int], get_row_stats: Callable[[slice], np.ndarray]
    ) -> np.ndarray:
        """Build a histogram for each combination of outcomes of the given splits, over all rows.

        Bit ``i`` of a histogram's index is set if its rows go right at ``cells[i]``.
        """
        group_ids = np.zeros(self.size, np.min_scalar_type(2 ** len(cells) - 1))
        for cell in reversed(cells):
            group_ids += group_ids
            group_ids += np.unpackbits(self._goes_right(cell), count=self.size)
        return self._summed(
            None, group_ids.astype(np.intp), 2 ** len(cells), get_row_stats
        )

    def _summed(
        self,
        rows: np.ndarray | None,
        group_ids: np.ndarray,
        num_groups: int,
        get_row_stats: Callable,
    ) -> np.ndarray:
        """Sum the statistics of ``rows`` (all rows if None) by group and cell."""
        row_stats = np.empty(len(group_ids), complex)
        default_offsets = group_ids * MAX_CODES_PER_PACK
        chunks = [
            slice(start, start + ROWS_PER_CHUNK)
            for start in range(0, len(group_ids), ROWS_PER_CHUNK)
        ]
        for chunk in chunks:
            row_stats[chunk] = get_row_stats(chunk if rows is None else rows[chunk])
        histograms = np.empty((num_groups, self._bins.starts[-1]), complex)
        for packed, (num_codes, cells, code_to_cells) in zip(
            self._codes, self._packs, strict=True
        ):
            by_code = np.zeros(
                (num_groups, max(num_codes, MAX_CODES_PER_PACK)), complex
            )
            flat = by_code.ravel()
            offsets = (
                group_ids * num_codes
                if num_codes > MAX_CODES_PER_PACK
                else default_offsets
            )
            for chunk in chunks:
                codes = (
                    packed[chunk]
                    if rows is None
                    else packed.take(rows[chunk], mode="wrap")
                )
                np.add.at(flat, offsets[chunk] + codes, row_stats[chunk])
            code_totals = by_code[:, :num_codes]
            histograms[:, cells] = (
                code_totals if code_to_cells is None else code_totals @ code_to_cells
            )
        return histograms

    def _goes_right(self, cell: int) -> np.ndarray:
        if cell not in self._right_of:
            bins = self._bins
            column = int(bins.columns_of(cell))
            if column not in self._columns:
                self._columns[column] = bins.unpack(self._codes, column)
            compare = np.greater if column < len(bins.cuts) else np.equal
            goes_right = compare(self._columns[column], int(cell - bins.starts[column]))
            self._right_of[cell] = np.packbits(goes_right)
        return self._right_of[cell]


def _build_code_cell_matrix(sizes: tuple[int, ...]) -> np.ndarray | None:
    """Build the indicator matrix mapping a pack's codes to cells; None for a single-column pack."""
    if len(sizes) == 1:
        return None
    columns = zip(sizes, build_unpack_tables(sizes), strict=True)
    return np.hstack(
        [np.eye(size, dtype=complex)[code_to_bin] for size, code_to_bin in columns]
    )
