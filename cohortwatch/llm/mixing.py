"""Mix data sources according to target weights that vary over training.

Training runs from time 0 to 1, and each source has a piecewise linear weight schedule. The
schedule's integral sets the source's share of the budget, and its CDF gives the fraction of that
share consumed by any time. A source's documents are shuffled and concatenated, then repeated for
each epoch. Each copy is assigned the time at which consumption reaches its midpoint, and the mix is
sorted by that time. Only DataFrame operations are used, and only scalar aggregates are collected.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.text import column_named
from cohortwatch.llm.frames import columns_except, materialise, null_safe_join_key
from cohortwatch.operators.windows import row_number, running_sum, with_windows

MAX_REPEATS = 3

# Each source's running total is split across hash buckets so that no task gets a whole source.
_NUM_BUCKETS = 4_096
_PLACEMENT_COLUMNS = ("source_size", "target", "positions")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning zero for null text."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def assign_schedules_round_robin(
    documents: DataFrame,
    weight_schedules: list[list[float]],
    source_column: str = "source",
) -> DataFrame:
    """Assign weight schedules round-robin to the sources in code point order, nulls last."""
    source = F.col("source")
    sources_df = materialise(
        documents.select(column_named(source_column)).toDF("source").distinct(), "mix"
    )
    ranked_df = with_windows(
        sources_df, [], [source.isNull(), source], rank=row_number()
    )
    schedules = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in weight_schedules)
    )
    schedule_index = ((F.col("rank") - 1) % len(weight_schedules)).cast("int")
    return ranked_df.select("source", schedules[schedule_index].alias("weights"))


def cumulative_integral(weights: Column) -> Column:
    """Return a schedule's cumulative trapezoidal integral at each of its evenly spaced times."""
    num_segments = F.size(weights) - 1
    return F.aggregate(
        F.sequence(F.lit(1), num_segments),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc,
            F.element_at(acc, -1) + (weights[i - 1] + weights[i]) / (2 * num_segments),
        ),
    )


def inverse_schedule_cdf(fraction: Column, weights: Column, areas: Column) -> Column:
    """Return the time at which a schedule's cumulative area reaches ``fraction`` of its total."""
    num_segments = F.size(weights) - 1
    target_area = fraction * F.element_at(areas, -1)

    def solve_in_segment(segment: Column) -> Column:
        start = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        remaining = (target_area - areas[segment]) * num_segments
        # Solve start * x + slope * x**2 / 2 = remaining, in a form that allows a slope of zero.
        root = F.sqrt(F.greatest(start * start + 2 * slope * remaining, F.lit(0.0)))
        return (
            segment + F.zeroifnull(F.try_divide(2 * remaining, start + root))
        ) / num_segments

    num_started = F.size(F.filter(areas, lambda area: area <= target_area))
    return F.transform(
        F.array(F.least(num_started, num_segments) - 1), solve_in_segment
    )[0]


def _clean_schedules(schedules: DataFrame) -> DataFrame:
    """Return one schedule per ``origin``, each with at least two finite, non-negative weights."""
    weights = F.transform(
        F.col("weights").cast("array<double>"),
        lambda weight: F.when((weight > 0) & (weight < float("inf")), weight).otherwise(
            0.0
        ),
    )
    padded_weights = F.when(F.size(weights) == 1, F.concat(weights, weights)).otherwise(
        weights
    )
    return (
        schedules.filter(F.size("weights") > 0)
        .groupBy(F.struct("source").alias("origin"))
        .agg(F.max(padded_weights).alias("weights"))
    )


def _allocate_budget(
    sources_df: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's cap."""
    weight = F.zeroifnull(F.element_at("areas", -1))
    cap = max_repeats * F.col("source_size")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale * (1 + 1e-14):
            return sources_df.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def assign_training_positions(
    documents: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    seed: int = 42,
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and the training ``positions`` of each row.

    ``schedules`` has a ``source`` and its ``weights`` at evenly spaced times from 0 to 1; a single
    weight means a constant schedule. A budget of ``budget_share`` times the total size is split into
    targets, each capped at ``max_repeats`` times the source's size. A row has one position in 0..1
    per copy in the mix, and each source's sampled size is within half a document of its target.
    The mix is deterministic for a given seed.

    Null is treated as a regular source. Sources without a schedule and rows with a null or
    non-positive size are not sampled. Duplicate rows count as separate documents. All rows are
    preserved, and existing columns with the same names as the outputs are replaced.
    """
    if max_repeats < 1 or budget_share < 0:
        raise ValueError("max_repeats must be positive, and budget_share not negative")
    id_hash = F.xxhash64(F.lit(seed), column_named(id_column))
    bucket_key = null_safe_join_key(
        source=column_named(source_column), no=F.pmod(id_hash, F.lit(_NUM_BUCKETS))
    )
    keyed_df = documents.select(
        bucket_key.alias("bucket"),
        id_hash.alias("draw"),
        F.greatest(column_named(size_column).cast("bigint"), F.lit(0)).alias("size"),
        F.struct(*columns_except(documents, _PLACEMENT_COLUMNS)).alias("row"),
    )

    buckets_df = materialise(
        keyed_df.groupBy("bucket").agg(F.sum("size").alias("bucket_size")), "mix"
    )
    buckets_df = buckets_df.withColumn("origin", F.struct("bucket.source"))
    sources_df = (
        buckets_df.groupBy("origin")
        .agg(F.sum("bucket_size").alias("source_size"))
        .join(_clean_schedules(schedules), "origin", "left")
        .withColumn("areas", cumulative_integral(F.col("weights")))
    )
    targets_df = _allocate_budget(
        materialise(sources_df, "mix"), budget_share, max_repeats
    )

    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_buckets = (
        Window.partitionBy("origin").orderBy("bucket.no").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy("bucket")
        .orderBy("draw", "size")
        .rowsBetween(*preceding_frame)
    )
    offsets_df = buckets_df.withColumn(
        "start", F.zeroifnull(F.sum("bucket_size").over(preceding_buckets))
    )
    midpoint = (
        F.col("start")
        + F.zeroifnull(F.sum("size").over(preceding_rows))
        + F.col("size") / 2
    )
    midpoints_df = keyed_df.join(
        offsets_df.join(targets_df, "origin"), "bucket"
    ).withColumn("middle", midpoint)

    target = F.col("target")
    weights = F.col("weights")
    areas = F.col("areas")
    midpoints = F.array(
        *(
            F.col("middle") + epoch * F.col("source_size")
            for epoch in range(max_repeats)
        )
    )
    sampled = F.filter(
        midpoints, lambda offset: (offset < target) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled, lambda offset: inverse_schedule_cdf(offset / target, weights, areas)
    )
    return midpoints_df.select(
        "row.*", "source_size", "target", positions.alias("positions")
    )


def build_training_order(
    positions_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Explode the output of ``assign_training_positions`` into one row per copy, with its ``epoch``.

    Rows are range-partitioned and sorted by ``position``, so Spark writes files in training order.
    Ties are broken by id, nulls first, which also avoids skew when many small sources share a
    position.
    """
    passthrough_cols = columns_except(positions_df, ["positions", "epoch", "position"])
    exploded_df = positions_df.select(
        *passthrough_cols, F.posexplode("positions").alias("epoch", "position")
    )
    sort_keys = ["position", column_named(id_column)]
    return exploded_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _with_file_row_index(rows: DataFrame) -> DataFrame:
    metadata = rows.metadataColumn("_metadata")
    return rows.select(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
        F.struct(*columns_except(rows, ["sequence"])).alias("row"),
    )


def with_sequence(mix_df: DataFrame) -> DataFrame:
    """Add ``sequence``, each row's zero-based index in a mix that was read back from Parquet.

    Spark reads the largest files first, so the saved order must be recovered from file names and
    row indexes. Input that is not read directly from Parquet files is first materialised in its
    current order. All rows are preserved, and an existing ``sequence`` column is replaced.
    """
    try:
        indexed_df = _with_file_row_index(mix_df)
    except AnalysisException:
        indexed_df = _with_file_row_index(materialise(mix_df, "mix"))
    file_counts_df = materialise(
        indexed_df.groupBy("file").agg((F.max("index") + 1).alias("rows")), "mix"
    )
    # Part numbers are zero-padded to only five digits, so longer file names must sort later.
    offsets_df = with_windows(
        file_counts_df, [], [F.length("file"), "file"], end=running_sum("rows")
    )
    sequence = (F.col("end") - F.col("rows") + F.col("index")).alias("sequence")
    return indexed_df.join(materialise(offsets_df, "mix"), "file", "left").select(
        "row.*", sequence
    )
