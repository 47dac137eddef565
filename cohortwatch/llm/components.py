"""Connected components of an edge list, computed by randomised contraction.

In each iteration, every task contracts its edges into stars, each centred on the member with the
lowest hash. A node in several stars connects their centres, and those edges form the next
iteration's graph. Each iteration is expected to eliminate a constant fraction of the nodes, so even
a path graph takes only O(log n) iterations. No task needs to hold a whole component in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.llm.frames import materialise
from cohortwatch.operators.joins import skew_lookup_join

MAX_EDGES_PER_TASK = 500_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of paired indices in place. ``roots`` maps each index to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to the node with the lowest rank that it is connected to in these batches."""
    edges = pa.Table.from_batches(batches)
    nodes = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    ranks = np.concatenate(
        [edges["left_rank"].to_numpy(), edges["right_rank"].to_numpy()]
    )
    _, first_indices, inverse_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = nodes[first_indices]
    roots = np.arange(len(first_indices))
    union_sets(roots, *np.split(inverse_indices, 2))
    return pa.record_batch({"node": nodes, "centre": nodes[roots]})


def _contract(links: DataFrame, seed: int, links_at_once: int) -> DataFrame:
    """Return a row per node and star ``centre``; ``parent`` is the node's lowest-ranked centre."""

    def hash_rank(node_column: str) -> Column:
        # This hash is a permutation of the 64-bit integers, so distinct nodes never collide.
        return F.xxhash64(F.lit(seed), node_column)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            for start in range(0, len(batch), links_at_once):
                buffer.append(batch.slice(start, links_at_once))
                if (edge_count := edge_count + len(buffer[-1])) >= links_at_once:
                    yield _contract_to_stars(buffer)
                    buffer, edge_count = [], 0
        if buffer:
            yield _contract_to_stars(buffer)

    reversed_edge = F.struct(F.col("right").alias("left"), F.col("left").alias("right"))
    stars = (
        links.select(F.inline(F.array(F.struct("left", "right"), reversed_edge)))
        # Co-locate each node's edges, but split those of high-degree nodes across tasks.
        .hint("rebalance", "left")
        # A retried task must produce the same stars, as other tasks may already have read some.
        .sortWithinPartitions("left", "right")
        .withColumns({"left_rank": hash_rank("left"), "right_rank": hash_rank("right")})
        .mapInArrow(contract_partition, "node bigint, centre bigint")
    )
    # Each node now has at most one row per contracted buffer, regardless of its degree.
    node_window = Window.partitionBy("node").orderBy(hash_rank("centre"))
    return stars.withColumns(
        {
            "parent": F.first("centre").over(node_window),
            "is_first": F.row_number().over(node_window) == 1,
        }
    )


def connected_components(
    links: DataFrame, links_at_once: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by a representative member.

    ``links`` has non-null bigint columns ``left`` and ``right``. Self-loops and duplicate edges
    are allowed.
    """
    parent_mappings: list[DataFrame] = []
    while not parent_mappings or not links.isEmpty():
        stars = materialise(
            _contract(links, len(parent_mappings), links_at_once), "components"
        )
        parent_mappings.append(
            stars.filter("is_first").select("node", F.col("parent").alias("component"))
        )
        links = stars.filter(F.col("centre") != F.col("parent")).select(
            F.col("centre").alias("left"), F.col("parent").alias("right")
        )

    components = parent_mappings.pop()
    for mapping in reversed(parent_mappings):
        joined_df = skew_lookup_join(
            mapping, components.toDF("component", "later"), ["component"], ["node"]
        )
        components = joined_df.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def with_min_component_label(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum ``label`` in each node's component. ``node`` must be unique."""
    members = materialise(
        connected_components(links).join(nodes.select("node", "label"), "node"),
        "members",
    )
    component_min_labels = members.groupBy("component").agg(
        F.min("label").alias("smallest")
    )
    node_min_labels = skew_lookup_join(
        members, component_min_labels, ["component"], ["node"]
    ).select("node", "smallest")
    return nodes.join(node_min_labels, "node", "left").withColumn(
        "smallest", F.coalesce("smallest", "label")
    )
