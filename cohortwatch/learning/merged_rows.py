"""Aggregate training rows with identical bins into one row holding their count and label sum.

Such rows are indistinguishable to a tree. With few features, the number of merged rows is bounded
by the number of bin combinations, regardless of the table size.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark import cloudpickle

from cohortwatch.learning.binned_trees import summable
from cohortwatch.learning.binning import (
    BLOCK_STORAGE_LEVEL,
    BinnedRows,
    Bins,
    Block,
    choose_block_count,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Column stored alongside the label in a merged block: the number of source rows per merged row.
COUNT_COLUMN = "_count"

# Rows cluster in a few bin combinations, but above this many combinations per row, duplicates
# are rare.
_MOST_COMBINATIONS_PER_ROW = 16


def should_merge_rows(rows: BinnedRows) -> bool:
    """Return whether there are few enough bin combinations for many rows to share one."""
    return math.prod(rows.bins.sizes) <= _MOST_COMBINATIONS_PER_ROW * rows.size


@contextmanager
def merged(rows: BinnedRows, label: str, largest_label: float) -> Iterator[BinnedRows]:
    """Yield one row per distinct bin combination, cached until the context exits."""
    num_partitions = choose_block_count(min(rows.size, math.prod(rows.bins.sizes)))
    make_summable = partial(summable, bound=largest_label, rows=rows.size)
    partial_aggregates = rows.blocks.flatMap(
        partial(_combine_and_partition, rows.bins, label, make_summable, num_partitions)
    )
    blocks = partial_aggregates.partitionBy(num_partitions, int).mapPartitionsWithIndex(
        partial(_reduce_to_block, rows.bins, label)
    )
    blocks.persist(BLOCK_STORAGE_LEVEL)
    try:
        yield BinnedRows(rows.bins, blocks, blocks.map(_block_row_count).sum())
    finally:
        blocks.unpersist()


def _block_row_count(block: Block) -> int:
    return len(block[2][COUNT_COLUMN])


def _pack_cardinalities(bins: Bins) -> list[int]:
    return [math.prod(sizes) for _, sizes in bins.packs]


def _aggregate_by_key(
    keys: np.ndarray, counts: np.ndarray | None, labels: np.ndarray
) -> list[np.ndarray]:
    unique_keys, group_indices = np.unique(keys, return_inverse=True)
    counts = np.bincount(group_indices, counts)
    count_dtype = np.min_scalar_type(int(counts.max()))
    return [unique_keys, counts.astype(count_dtype), np.bincount(group_indices, labels)]


def _combine_and_partition(
    bins: Bins, label: str, exact: partial, tasks: int, block: Block
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Combine a block's rows map-side, then hash-partition them by bin combination."""
    _, codes, columns_by_name = block
    keys = np.ravel_multi_index(codes, _pack_cardinalities(bins))
    columns = _aggregate_by_key(keys, None, exact(columns_by_name[label].astype(float)))
    partition_ids = (
        columns[0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    ) % tasks
    order = np.argsort(partition_ids, kind="stable")
    target_partitions, starts = np.unique(partition_ids[order], return_index=True)
    for partition_id, row_indices in zip(
        target_partitions.tolist(), np.split(order, starts[1:]), strict=True
    ):
        yield partition_id, [column[row_indices] for column in columns]


def _reduce_to_block(
    bins: Bins, label: str, number: int, pieces: Iterable[tuple]
) -> Iterator[Block]:
    if partial_aggregates := [columns for _, columns in pieces]:
        keys, counts, labels = _aggregate_by_key(
            *map(np.concatenate, zip(*partial_aggregates, strict=True))
        )
        sizes = _pack_cardinalities(bins)
        packs = zip(np.unravel_index(keys, sizes), sizes, strict=True)
        codes = [
            pack_codes.astype(np.min_scalar_type(size - 1))
            for pack_codes, size in packs
        ]
        yield number, codes, {label: labels, COUNT_COLUMN: counts}
