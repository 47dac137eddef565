"""Measure feature drift between uploaded student data and the training cohort.

Both datasets are aggregated to value counts before any join or ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.execution import checkpoint_reliably
from cohortwatch.functions.gpa import HIGHEST_GPA, LOWEST_GPA
from cohortwatch.functions.text import parse_decimal, translate
from cohortwatch.operators.features import value_counts
from cohortwatch.operators.joins import skew_lookup_join
from cohortwatch.operators.reshaping import union_all
from cohortwatch.operators.windows import group_sum, running_sum, with_windows
from cohortwatch.schemas import GPA_COLUMNS, GPA_FEATURES

_VALUE_KEY_COLUMNS = ("feature", "value", "text")


def _valid_row_count() -> Column:
    has_value = F.col("value").isNotNull() | F.col("text").isNotNull()
    return F.when(has_value, F.col("rows")).otherwise(0)


def _cumulative_training_counts(training: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Return the training row count and cumulative count at each ``point`` in either dataset."""
    grouped = union_all([training, uploaded.select(*_VALUE_KEY_COLUMNS)]).groupBy(
        *_VALUE_KEY_COLUMNS
    )
    counts = grouped.agg(F.zeroifnull(F.sum(_valid_row_count())).alias("trained"))
    ranked = with_windows(
        counts,
        ["feature"],
        _VALUE_KEY_COLUMNS[1:],
        trained_so_far=running_sum("trained"),
    )
    return ranked.select(
        F.struct(*_VALUE_KEY_COLUMNS).alias("point"), "trained", "trained_so_far"
    )


def compute_upload_drift(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute the valid value count, mean and ``distance`` from the cohort per upload and feature.

    GPA features use the Kolmogorov-Smirnov distance over numeric values within the GPA range.
    Programme uses the total variation distance, and ``unseen`` counts the rows whose programme is
    not in the cohort. The distance is null if either dataset has no valid values.
    """
    parsed = rows.withColumns(
        {name: parse_decimal(F.col(name)) for name in GPA_COLUMNS}
    )
    valid_gpas = {
        name: F.when(F.col(name).between(LOWEST_GPA, HIGHEST_GPA), F.col(name))
        for name in GPA_COLUMNS
    }
    uploaded = checkpoint_reliably(
        value_counts(parsed.withColumns(valid_gpas), GPA_FEATURES, ["upload_id"])
    )
    training = checkpoint_reliably(value_counts(cohort, GPA_FEATURES))

    valid_count = _valid_row_count()
    feature = F.col("feature")
    mean = F.try_divide(F.sum(F.col("value") * valid_count), F.sum(valid_count))
    train_stats = training.groupBy("feature").agg(F.sum(valid_count), mean).collect()
    train_total = translate(
        feature, {name: total for name, total, _ in train_stats}
    ).cast("bigint")
    train_mean = translate(
        feature, {name: value for name, _, value in train_stats}
    ).cast("double")

    upload_cumulative = with_windows(
        uploaded.withColumn("point", F.struct(*_VALUE_KEY_COLUMNS)),
        by=["upload_id", "feature"],
        order=_VALUE_KEY_COLUMNS[1:],
        so_far=running_sum(valid_count),
        total=group_sum(valid_count),
    )
    train_cumulative = _cumulative_training_counts(training, uploaded)
    joined = skew_lookup_join(
        upload_cumulative, train_cumulative, ["point"], ["upload_id", "point"]
    )

    def share_diff(upload_rows: Column, train_rows: Column) -> Column:
        return F.try_divide(upload_rows, "total") - F.try_divide(
            train_rows, train_total
        )

    # An upload's CDF is constant between its values, so the largest gap is at or just below a value.
    upload_cum = F.col("so_far")
    train_count = F.col("trained")
    train_cum = F.col("trained_so_far")
    cdf_gaps = (
        share_diff(upload_cum, train_cum),
        share_diff(upload_cum - valid_count, train_cum - train_count),
    )
    # Both distributions sum to one, so half the L1 distance equals the sum of positive differences.
    positive_diff = (
        share_diff(valid_count, train_count)
        + F.abs(share_diff(valid_count, train_count))
    ) / 2
    is_gpa = feature.isin(*GPA_COLUMNS)
    return joined.groupBy("upload_id", "feature").agg(
        F.sum(valid_count).alias("usable"),
        F.sum(F.col("rows") - valid_count).alias("unusable"),
        F.when(
            ~is_gpa, F.sum(F.when(train_count == 0, valid_count).otherwise(0))
        ).alias("unseen"),
        mean.alias("upload_mean"),
        train_mean.alias("training_mean"),
        F.when(is_gpa, F.max(F.greatest(*map(F.abs, cdf_gaps))))
        .otherwise(F.sum(positive_diff))
        .alias("distance"),
    )
