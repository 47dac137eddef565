"""SimHash near-duplicate detection using a join on per-segment popcounts.

Each fingerprint is split into segments and mapped to a point whose coordinates are their
popcounts. Flipping a bit changes one coordinate by one, so Manhattan distance is a lower bound on
Hamming distance. A grid-based range join finds candidates, whose fingerprints are then compared.

Each boundary between adjacent counts on an axis is assigned to a group. Two points at distance
``d`` are separated by ``d`` boundaries, so among the grids that each omit ``d`` groups, at least
one puts both points in the same cell. Using ``d + 1`` groups gives the standard shifted grids;
more groups give more grids with smaller cells. No choice produces false negatives.

A point is stored as one bigint with each count in unary. Each boundary is then a bit, each grid
is a bitmask, and Manhattan distance is the number of bits in which two points differ.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.text import column_named
from cohortwatch.llm.components import with_min_component_label
from cohortwatch.llm.frames import (
    BatchFunction,
    materialise,
    null_safe_join_key,
    sanitise_text,
    with_batch_columns,
)
from cohortwatch.operators.joins import skew_lookup_join, join_many_to_many

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENT_BITS = 2

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_MAX_GRIDS = 128
_BYTES_AT_ONCE = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def _iter_shingle_blocks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield lower-cased word shingles, one block of text at a time to limit memory use."""
    words: list[bytes] = []
    start = num_words = 0
    while start < len(text):
        whitespace = _WHITESPACE_PATTERN.search(text, start + _BYTES_AT_ONCE)
        end = whitespace.end() if whitespace else len(text)
        new_words = text[start:end].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + new_words
        start, num_words = end, num_words + len(new_words)
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: bits set in over half the shingles' XXH64 hashes."""
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for block in _iter_shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, block, repeat(_HASH_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def encode_segment_popcounts(bits: Column, segment_bits: int) -> Column:
    """Replace each segment with the unary encoding of its popcount."""
    unary = F.array(
        *(F.lit(2**count - 1).cast("bigint") for count in range(segment_bits + 1))
    )
    coordinates = []
    for start in range(0, _FINGERPRINT_BITS, segment_bits):
        count = F.bit_count(
            F.shiftrightunsigned(bits, start).bitwiseAND(2**segment_bits - 1)
        )
        coordinates.append(F.shiftleft(unary[count], start))
    return reduce(lambda point, coordinate: point.bitwiseOR(coordinate), coordinates)


def _collision_probability(mask: int, segment_bits: int) -> float:
    """Return the probability that two random fingerprints fall into the same grid cell."""
    probability = 1.0
    for start in range(0, _FINGERPRINT_BITS, segment_bits):
        cell_sizes: Counter[int] = Counter()
        for count in range(segment_bits + 1):
            cell_sizes[(2**count - 1) << start & mask] += math.comb(segment_bits, count)
        probability *= sum(size**2 for size in cell_sizes.values()) / 4**segment_bits
    return probability


def choose_grid_masks(
    num_fingerprints: int, max_distance: int, segment_bits: int
) -> list[int]:
    """Return masks for the fewest grids that each expect under one random collision per point."""
    for num_groups in range(max_distance + 1, _FINGERPRINT_BITS + 1):
        masks = [
            sum(
                1 << bit
                for bit in range(_FINGERPRINT_BITS)
                if bit % num_groups not in omitted_groups
            )
            for omitted_groups in combinations(range(num_groups), max_distance)
        ]
        expected_collisions = num_fingerprints * max(
            _collision_probability(mask, segment_bits) for mask in masks
        )
        if (
            expected_collisions < 1
            or math.comb(num_groups + 1, max_distance) > _MAX_GRIDS
        ):
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return each pair (left < right) of unique ``fingerprint`` values within the Hamming distance.

    Skewed cells are compared in blocks across tasks. The join emits only verified pairs, once each.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS or segment_bits not in (
        2,
        4,
        8,
        16,
        32,
    ):
        raise ValueError(
            "max_distance must be 0 to 63, and segment_bits 2, 4, 8, 16 or 32"
        )
    masks = choose_grid_masks(fingerprints.count(), max_distance, segment_bits)
    mask_literals = [F.lit(mask).cast("bigint") for mask in masks]
    point = encode_segment_popcounts(F.col("fingerprint"), segment_bits)
    cells = (
        fingerprints.select("fingerprint", point.alias("point"))
        .select("*", F.posexplode(F.array(*mask_literals)).alias("grid", "walls"))
        .withColumn("cell", F.col("point").bitwiseAND(F.col("walls")))
        .drop("walls")
    )

    left = F.col("fingerprint_x")
    right = F.col("fingerprint_y")
    point_xor = F.col("point_x").bitwiseXOR(F.col("point_y"))
    first_shared_grid = F.coalesce(
        *(
            F.when(point_xor.bitwiseAND(mask) == 0, grid)
            for grid, mask in enumerate(mask_literals)
        )
    )
    return (
        join_many_to_many(cells, cells, ["grid", "cell"], ["fingerprint"])
        .filter((left < right) & (F.bit_count(point_xor) <= max_distance))
        .filter(F.bit_count(left.bitwiseXOR(right)) <= max_distance)
        .filter(F.col("grid") == first_shared_grid)
        .select(left.alias("left"), right.alias("right"))
    )


def _row_sort_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts by id, nulls last, and breaks ties by a hash of the text."""
    doc_id = column_named(id_column)
    text_hash = F.xxhash64(column_named(text_column))
    return null_safe_join_key(unnamed=doc_id.isNull(), id=doc_id, text=text_hash)


def _group(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's label and fingerprint (``node``), and each node's ``smallest`` label."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def make_batch_function() -> BatchFunction:
        return lambda texts: (
            [fingerprint(text, shingle_words) for text in texts.to_pylist()],
        )

    texts = documents.select(
        _row_sort_key(id_column, text_column).alias("label"),
        sanitise_text(text_column).alias("text"),
    )
    hashed = with_batch_columns(
        texts, F.col("text").cast("binary"), "node bigint", make_batch_function
    )
    rows = materialise(hashed.drop("text"), "fingerprints")
    # Collapse identical fingerprints into one node so that duplicates can't skew later steps.
    nodes = materialise(
        rows.groupBy("node").agg(F.min("label").alias("label")), "fingerprints"
    )
    edges = find_near_duplicate_pairs(
        nodes.select(F.col("node").alias("fingerprint")), max_distance
    )
    return rows, with_min_component_label(nodes, edges)


def simhash_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id`` (its component's minimum id).

    Text is split on ASCII whitespace, and only A-Z are lower-cased. A text with too few words
    forms a single shingle. Null or blank text has fingerprint zero and is matched like any other.
    Duplicate rows are preserved, null ids sort last, and other columns are ignored.
    """
    rows, components = _group(
        documents, id_column, text_column, shingle_words, max_distance
    )
    return skew_lookup_join(rows, components.drop("label"), ["node"], ["label"]).select(
        F.col("label.id").alias(id_column),
        F.lower(F.lpad(F.hex("node"), _FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        F.col("smallest.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per ``simhash_groups`` group: the minimum id, even if it is duplicated."""
    _, components = _group(
        documents, id_column, text_column, shingle_words, max_distance
    )
    representatives = components.filter(F.col("label") == F.col("smallest")).select(
        "label"
    )
    labelled = documents.select(
        _row_sort_key(id_column, text_column).alias("label"), F.struct("*").alias("row")
    )
    return (
        labelled.dropDuplicates(["label"])
        .join(representatives, "label", "left_semi")
        .select("row.*")
    )
