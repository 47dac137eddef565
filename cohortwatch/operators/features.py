"""Fit feature preprocessing statistics as DataFrames and apply them with joins.

Numeric features are imputed with the median, then standardised. Categorical features are imputed
with the mode and one-hot encoded. All statistics are derived from one table of value counts, so
the training data is scanned once regardless of the number of features.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortwatch.functions.text import translate
from cohortwatch.operators.joins import skew_lookup_join
from cohortwatch.operators.quantiles import quantile_from_ranks, rank_value_counts
from cohortwatch.operators.windows import group_sum, row_number, with_windows
from cohortwatch.schemas import Features, has_column


def find_populated_features(rows: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the candidate columns that exist and have a non-null value, preserving their order."""
    existing_cols = [name for name in candidates if has_column(rows, name)]
    if not existing_cols:
        return []
    counts = rows.agg(*(F.count(name) for name in existing_cols)).first()
    return [name for name, count in zip(existing_cols, counts, strict=True) if count]


def value_counts(
    rows: DataFrame, features: Features, by: Sequence[str] = ()
) -> DataFrame:
    """Count each feature's values, including nulls, as (feature, kind, value, text, rows)."""

    def build_struct(name: str, kind: str, value: Column, text: Column) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(kind).alias("kind"),
            value.cast("double").alias("value"),
            text.cast("string").alias("text"),
        )

    structs = [
        build_struct(name, "numeric", F.col(name), F.lit(None))
        for name in features.numeric
    ]
    structs += [
        build_struct(name, "category", F.lit(None), F.col(name))
        for name in features.categorical
    ]
    return (
        rows.select(*by, F.inline(F.array(*structs)))
        .groupBy(*by, "feature", "kind", "value", "text")
        .agg(F.count("*").alias("rows"))
    )


def compute_numeric_statistics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the median (``fill_number``), ``mean`` and ``scale`` of each numeric feature.

    Mean and scale describe the column after imputation. The scale is the population standard
    deviation, or 1 for a constant column. All-null features are omitted.
    """
    group_cols = [*by, "feature"]
    value = F.col("value")
    has_value = F.col("value").isNotNull()
    numeric_counts = counts.filter(F.col("kind") == "numeric").select(
        *group_cols,
        "value",
        F.when(has_value, F.col("rows")).otherwise(0).alias("rows"),
        F.when(has_value, 0).otherwise(F.col("rows")).alias("gaps"),
    )
    ranked = rank_value_counts(
        numeric_counts, group_cols, value_sum=group_sum(value * F.col("rows"))
    )
    observed_mean = F.try_divide("value_sum", "total")
    moments = ranked.groupBy(*group_cols).agg(
        quantile_from_ranks(0.5).alias("fill_number"),
        F.min(observed_mean).alias("known_mean"),
        F.sum(F.col("rows") * (value - observed_mean) ** 2).alias("known_squares"),
        F.sum("rows").alias("known"),
        F.sum("gaps").alias("gaps"),
        (F.min(value) == F.max(value)).alias("constant"),
    )

    # Treat the imputed values as a second sample with zero variance and pool it with the observed one.
    total_count = F.col("known") + F.col("gaps")
    null_rate = F.col("gaps") / total_count
    delta = F.col("fill_number") - F.col("known_mean")
    mean = F.col("known_mean") + null_rate * delta
    variance = (
        F.col("known_squares") + null_rate * F.col("known") * delta**2
    ) / total_count
    return moments.filter(F.col("known") > 0).select(
        *group_cols,
        "fill_number",
        F.when(F.col("constant"), F.col("fill_number")).otherwise(mean).alias("mean"),
        F.when(F.col("constant"), 1.0).otherwise(F.sqrt(variance)).alias("scale"),
    )


def compute_feature_statistics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of statistics per feature, omitting all-null features.

    Numeric features have the columns from ``compute_numeric_statistics``. Categorical features have
    ``fill_text`` (the mode, with ties broken by the smallest value) and the number of
    ``categories``. Columns that don't apply to a feature's kind are null.
    """
    numeric_stats = compute_numeric_statistics(counts, by).select(
        *by, "feature", F.lit("numeric").alias("kind"), "fill_number", "mean", "scale"
    )
    categorical_stats = (
        counts.filter(F.col("text").isNotNull())
        .groupBy(*by, "feature", "kind")
        .agg(
            F.min_by("text", F.struct(-F.col("rows"), "text")).alias("fill_text"),
            F.count("*").alias("categories"),
        )
    )
    return numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)


def index_categories(counts: DataFrame) -> DataFrame:
    """Assign each category a 0-based index (``place``) within its feature, in code point order."""
    categories = counts.filter(F.col("text").isNotNull()).select("feature", "text")
    numbered = with_windows(categories, ["feature"], ["text"], place=row_number())
    return numbered.withColumn("place", (F.col("place") - 1).cast("int"))


@dataclass(frozen=True)
class ScalingParams:
    """Imputation and standardisation parameters for one numeric feature."""

    fill: float
    mean: float
    scale: float


@dataclass(frozen=True)
class Preparation:
    """Fitted per-feature parameters from ``compute_feature_statistics``, in slot order."""

    scalings: dict[str, ScalingParams]
    commonest: dict[str, str]
    category_counts: dict[str, int]

    @classmethod
    def from_statistics(
        cls, statistics: Iterable[Row], features: Features
    ) -> "Preparation":
        stats_by_feature = {row.feature: row for row in statistics}
        features = features.only(stats_by_feature)
        numeric_stats = [stats_by_feature[name] for name in features.numeric]
        return cls(
            {
                row.feature: ScalingParams(row.fill_number, row.mean, row.scale)
                for row in numeric_stats
            },
            {name: stats_by_feature[name].fill_text for name in features.categorical},
            {name: stats_by_feature[name].categories for name in features.categorical},
        )

    def standardised(self, name: str) -> Column:
        """Impute and standardise a numeric feature, or return null if it was not fitted."""
        if name not in self.scalings:
            return F.lit(None).cast("double")
        scaling = self.scalings[name]
        imputed = F.coalesce(F.col(name).cast("double"), F.lit(scaling.fill))
        return (imputed - scaling.mean) / scaling.scale

    def filled(self, name: str) -> Column:
        """Impute nulls in a categorical feature with its training mode."""
        return F.coalesce(F.col(name).cast("string"), F.lit(self.commonest.get(name)))


def build_sparse_matrix(
    rows: DataFrame, key: str, preparation: Preparation, category_index: DataFrame
) -> DataFrame:
    """Build model inputs as (``key``, slot, slot_value): the numeric block, then the one-hot block.

    Category slots come from a join with ``category_index``, so features may have any cardinality.
    Categories not seen in training match no slot.
    """
    scaled = F.array(*map(preparation.standardised, preparation.scalings)).cast(
        "array<double>"
    )
    numeric_block = rows.select(key, F.posexplode(scaled).alias("slot", "slot_value"))
    if not preparation.commonest:
        return numeric_block

    sizes = preparation.category_counts
    offsets = dict(
        zip(sizes, accumulate(sizes.values(), initial=len(preparation.scalings)))
    )
    slots = category_index.select(
        "feature",
        "text",
        (translate(F.col("feature"), offsets) + F.col("place")).alias("slot"),
    )
    unpivoted = rows.select(
        key, *(preparation.filled(name).alias(name) for name in sizes)
    ).unpivot(key, list(sizes), "feature", "text")
    matched = skew_lookup_join(
        unpivoted, slots, ["feature", "text"], identity=[key, "feature"], how="inner"
    )
    return numeric_block.union(matched.select(key, "slot", F.lit(1.0)))
