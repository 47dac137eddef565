"""Bin training rows into compact blocks for training trees on large tables.

MLlib's trees use four bytes per row and one-hot slot, rebuilt for every fit. Here a categorical
feature is a single index regardless of cardinality, and all fits share the same cached blocks.
"""

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.execution import cached
from cohortwatch.learning.encoder import COMPACT
from cohortwatch.operators.quantiles import rank_value_counts
from cohortwatch.operators.windows import lag, row_number
from cohortwatch.session import ensure_checkpoint_dir

# Pickle this module by value, so executors need NumPy and Arrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bins per numeric feature; matches MLlib's default ``maxBins``.
MAX_BINS = 32

# Columns with few bins are packed into one byte, so a single pass aggregates all of them.
MAX_CODES_PER_PACK = 256

_FEWEST_BLOCKS, _MOST_ROWS_PER_BLOCK = 6, 500_000

# Blocks are already compact; a serialised cache would decompress them on every pass.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# One partition's rows: (block ID, packed bin codes, labels by column name).
Block = tuple[int, list[np.ndarray], dict[str, np.ndarray]]


@dataclass
class Bins:
    """Binning scheme for ``COMPACT``: numeric bin edges (``cuts``), then categorical cardinalities.

    A *cell* is one bin of one column and identifies a candidate split: numeric values above that
    bin, or that one category, versus the rest. One-hot encoding yields the same candidate splits.
    """

    cuts: list[list[float]]
    categories: list[int]

    def __post_init__(self) -> None:
        self.sizes = [len(cuts) + 1 for cuts in self.cuts] + self.categories
        self.packs = _packs(self.sizes)
        # Offset of each column's first cell, followed by the total number of cells.
        self.starts = np.cumsum([0, *self.sizes])
        self.slot_count = len(self.cuts) + sum(self.categories)
        # An unsigned dtype whose maximum is never a bin index, even for an unseen category.
        self.dtype = np.min_scalar_type(max(self.sizes) + 1)

    @property
    def slots(self) -> np.ndarray:
        """The one-hot vector slot of each cell."""
        num_numeric = len(self.cuts)
        numeric_slots = np.arange(num_numeric).repeat(self.sizes[:num_numeric])
        return np.concatenate(
            [numeric_slots, num_numeric + np.arange(sum(self.categories))]
        )

    def of(self, compact: pa.Array) -> np.ndarray:
        """Convert ``COMPACT`` values to bin indices with shape (columns, rows)."""
        values = compact.flatten().to_numpy().reshape(-1, len(self.sizes)).T
        binned = np.empty(values.shape, self.dtype)
        for column, cuts in enumerate(self.cuts):
            binned[column] = np.searchsorted(cuts, values[column])
        binned[len(self.cuts) :] = values[len(self.cuts) :]
        return binned

    def pack(self, binned: np.ndarray) -> list[np.ndarray]:
        """Encode the bin indices of each pack of columns as one code per row."""
        return [
            np.ravel_multi_index(binned[columns], sizes).astype(
                np.min_scalar_type(math.prod(sizes) - 1)
            )
            for columns, sizes in self.packs
        ]

    def unpack(self, codes: Sequence[np.ndarray], column: int) -> np.ndarray:
        """Decode one column's bin indices from the output of ``pack``."""
        pack_idx = next(
            i for i, (columns, _) in enumerate(self.packs) if column in columns
        )
        columns, sizes = self.packs[pack_idx]
        return (
            build_unpack_tables(sizes)[columns.index(column)]
            .astype(self.dtype)
            .take(codes[pack_idx])
        )

    def columns_of(self, cells: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts[1:], cells, side="right")


def _packs(sizes: Sequence[int]) -> list[tuple[list[int], tuple[int, ...]]]:
    """Group columns into packs that share a code; return each pack's columns and bin counts."""
    packs: list[dict[int, int]] = []
    for column, size in sorted(enumerate(sizes), key=lambda item: -item[1]):
        if candidates := [
            pack
            for pack in packs
            if math.prod(pack.values()) * size <= MAX_CODES_PER_PACK
        ]:
            min(candidates, key=len)[column] = size
        else:
            packs.append({column: size})
    return [(list(pack), tuple(pack.values())) for pack in packs]


def build_unpack_tables(sizes: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    """Build a code-to-bin lookup table for each column of a pack."""
    return np.unravel_index(np.arange(math.prod(sizes)), sizes)


class BinnedRows(NamedTuple):
    """A binned training set of ``size`` rows, with one ``Block`` per partition."""

    bins: Bins
    blocks: RDD
    size: int


def choose_block_count(rows: int) -> int:
    """Choose a block count that caps block size and divides evenly across common core counts."""
    return _FEWEST_BLOCKS * math.ceil(rows / (_FEWEST_BLOCKS * _MOST_ROWS_PER_BLOCK))


def find_bin_edges(numeric_df: DataFrame) -> list[list[float]]:
    """Find roughly equal-frequency bin edges per column, at midpoints between adjacent values."""
    cuts: list[list[float]] = [[] for _ in numeric_df.columns]
    if not cuts:
        return cuts
    exploded_df = numeric_df.select(
        F.posexplode(F.array(*numeric_df.columns)).alias("column", "value")
    )
    counts_df = exploded_df.groupBy("column", "value").agg(F.count("*").alias("rows"))
    window_exprs = {"place": row_number(), "before": lag("value")}
    with cached(counts_df), cached(
        rank_value_counts(counts_df, ["column"], **window_exprs)
    ) as ranked_df:
        bucket = F.ceil(
            (F.col("rows_so_far") - F.col("rows") / 2) * MAX_BINS / F.col("total")
        )
        by_bucket = ranked_df.groupBy("column", bucket.alias("step"))
        rank_spans = by_bucket.agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        ).collect()
        is_bin_start = F.lit(False)
        for column in range(len(cuts)):
            start_ranks = _find_bin_starts(
                [span for span in rank_spans if span.column == column]
            )
            is_bin_start |= (F.col("column") == column) & F.col("place").isin(
                start_ranks
            )
        midpoints_df = ranked_df.filter(is_bin_start).select(
            "column", (F.col("before") + F.col("value")) / 2
        )
        for column, cut in sorted(midpoints_df.collect()):
            cuts[column].append(cut)
    return cuts


def _find_bin_starts(rank_spans: list) -> list[int]:
    """Return the rank, among a column's distinct values, at which each bin but the first starts."""
    num_distinct = max(span.last for span in rank_spans)
    start_ranks = [1]
    for bucket in range(1, MAX_BINS):
        target_rank = min(
            (span.first for span in rank_spans if span.step > bucket),
            default=num_distinct + 1,
        )
        start_ranks.append(
            max(start_ranks[-1] + 1, target_rank if num_distinct > MAX_BINS else 0)
        )
    return [rank for rank in start_ranks[1:] if rank <= num_distinct]


def _downcast_labels(labels: np.ndarray) -> np.ndarray:
    """Downcast labels to ``uint8`` if the conversion is lossless."""
    downcast = np.nan_to_num(labels).clip(0, 255).astype(np.uint8)
    return downcast if np.array_equal(downcast, labels) else labels


def persist_blocks(encoded_df: DataFrame, bins: Bins, labels: Sequence[str]) -> RDD:
    """Convert each partition to a cached ``Block``, checkpointed to survive executor loss."""

    def to_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_columns = [
            [
                *(batch[name].to_numpy().copy() for name in labels),
                *bins.pack(bins.of(batch[0])),
            ]
            for batch in batches
        ]
        if batch_columns:
            columns = [
                np.concatenate(chunks) for chunks in zip(*batch_columns, strict=True)
            ]
            payload = columns[len(labels) :], dict(
                zip(labels, map(_downcast_labels, columns))
            )
            yield pa.record_batch({"block": [pickle.dumps(payload)]})

    ensure_checkpoint_dir(encoded_df.sparkSession)
    training_df = encoded_df.select(
        COMPACT, *(F.col(name).cast("double").alias(name) for name in labels)
    )
    blocks = training_df.mapInArrow(
        to_block, "block binary"
    ).rdd.mapPartitionsWithIndex(
        lambda partition_id, rows: (
            (partition_id, *pickle.loads(row.block)) for row in rows
        )
    )
    blocks.persist(BLOCK_STORAGE_LEVEL).checkpoint()
    blocks.count()
    return blocks
