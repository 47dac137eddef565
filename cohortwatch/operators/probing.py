"""Bounded sampling of a table's key distribution, used only to balance work across tasks.

Query results never depend on which rows are sampled.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.session import get_shuffle_partitions

SAMPLES_PER_TASK = 8
MAX_SAMPLES = 1 << 15

# Minimum input rows per sample. Smaller tables are not worth splitting and yield no samples.
MIN_ROWS_PER_PROBE = 5_000


def sample_values(rows: DataFrame, value: Column, identity: Column) -> list:
    """Sample ``value`` uniformly: a few rows per shuffle partition, fewer for small tables.

    Rows are hashed by ``identity`` into buckets and one row is kept per bucket. This takes a
    single pass, needs no prior row count and is deterministic. Values are round-tripped through
    JSON, so structs are returned as dicts.
    """
    num_buckets = min(
        SAMPLES_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_SAMPLES
    )
    buckets = (
        rows.select(value.alias("value"), F.xxhash64(identity).alias("draw"))
        .groupBy(F.pmod("draw", F.lit(num_buckets)).alias("slot"))
        .agg(
            F.to_json(F.array(F.min_by("value", "draw"))).alias("text"),
            F.count("*").alias("met"),
        )
        .collect()
    )
    sample_size = sum(bucket.met for bucket in buckets) // MIN_ROWS_PER_PROBE
    return [json.loads(bucket.text)[0] for bucket in sorted(buckets)[:sample_size]]
