"""Salted equi-joins for skewed join keys.

Only hot keys are salted, each in proportion to its size, so other keys are joined without
replication. Broadcast decisions are left to Spark's size estimates.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.text import column_named
from cohortwatch.operators.probing import SAMPLES_PER_TASK, sample_values
from cohortwatch.session import get_shuffle_partitions

PAIRS_PER_TASK = 4_000_000


def skew_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    identity: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must be unique on the join key, salting hot keys.

    ``identity`` lists the columns that uniquely identify a row; their hash determines its salt.
    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Hot keys are detected by eagerly
    sampling ``rows``, or ``keys_like`` if given as a cheaper source of the same keys.
    """
    key_hash = F.xxhash64(*on)
    sample_counts = Counter(
        sample_values(
            rows if keys_like is None else keys_like, key_hash, F.struct(*identity)
        )
    )
    num_buckets = _salt_bucket_count(
        key_hash,
        {key: math.ceil(n / SAMPLES_PER_TASK) for key, n in sample_counts.items()},
    )
    salted_df = rows.withColumn("_share", _hash_salt(identity, num_buckets))
    replicated_df = lookup_df.withColumn("_share", _explode_salts(num_buckets))
    joined_df = salted_df.join(replicated_df, [*on, "_share"], how).drop("_share")
    lookup_cols = [name for name in joined_df.columns if name not in rows.columns]
    return joined_df.select(*map(column_named, [*rows.columns, *lookup_cols]))


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    identity: Sequence[str],
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Perform a null-safe many-to-many inner join, suffixing non-key columns with _x and _y.

    Keys that produce more than ``pairs_per_task`` pairs are salted into a grid of blocks.
    """
    grids = _plan_skewed_key_grids(left, right, on, pairs_per_task)
    key_hash = F.xxhash64(*on)
    left_buckets = _salt_bucket_count(
        key_hash, {key: grid[0] for key, grid in grids.items()}
    )
    right_buckets = _salt_bucket_count(
        key_hash, {key: grid[1] for key, grid in grids.items()}
    )

    def salt_side(
        rows: DataFrame, suffix: str, block_row: Column, block_column: Column
    ) -> DataFrame:
        non_key_cols = [
            name for name in rows.columns if name.lower() not in map(str.lower, on)
        ]
        return rows.select(
            F.struct(*on).alias("_key"),
            block_row.alias("_block_row"),
            block_column.alias("_block_column"),
            *(column_named(name).alias(name + suffix) for name in non_key_cols),
        )

    join_keys = ["_key", "_block_row", "_block_column"]
    joined_df = salt_side(
        left, "_x", _hash_salt(identity, left_buckets), _explode_salts(right_buckets)
    ).join(
        salt_side(
            right,
            "_y",
            _explode_salts(left_buckets),
            _hash_salt(identity, right_buckets),
        ),
        join_keys,
    )
    return joined_df.select("_key.*", "*").drop(*join_keys)


def _plan_skewed_key_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str], pairs_per_task: int
) -> dict[int, tuple[int, int]]:
    """Return the (left, right) salt bucket counts of the keys with the most pairs, by key hash.

    The result has at most one entry per shuffle partition. Any key beyond that limit produces
    less than one task's share of the pairs and is joined without salting.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    key_hash = F.xxhash64(*on).alias("key")
    keys_df = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    key_counts_df = keys_df.groupBy("key").agg(
        F.count_if("is_left").alias("left"),
        F.count_if(~F.col("is_left")).alias("right"),
    )
    pair_count = F.col("left").cast("double") * F.col("right")
    hot_keys_df = (
        key_counts_df.filter(pair_count > pairs_per_task)
        .orderBy(pair_count.desc())
        .limit(num_partitions)
    )

    grids = {}
    for key, left_count, right_count in hot_keys_df.collect():
        num_blocks = min(
            math.ceil(left_count * right_count / pairs_per_task),
            SAMPLES_PER_TASK * num_partitions,
        )
        left_buckets = min(
            math.ceil(math.sqrt(num_blocks * left_count / right_count)), num_blocks
        )
        grids[key] = (left_buckets, math.ceil(num_blocks / left_buckets))
    return grids


def _salt_bucket_count(key_hash: Column, buckets_by_hash: Mapping[int, int]) -> Column:
    """Return the number of salt buckets for the row's key, defaulting to 1."""
    hot_keys = [
        {"key": key, "shares": n} for key, n in buckets_by_hash.items() if n > 1
    ]
    if not hot_keys:
        return F.lit(1)
    entries = F.from_json(
        F.lit(json.dumps(hot_keys)), "array<struct<key: bigint, shares: int>>"
    )
    return F.coalesce(F.try_element_at(F.map_from_entries(entries), key_hash), F.lit(1))


def _hash_salt(identity: Sequence[str], num_buckets: Column) -> Column:
    return F.pmod(F.hash(*identity), num_buckets)


def _explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))
