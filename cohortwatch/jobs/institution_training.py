"""Train one low-performance model per institution, sharing passes over the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.execution import cached
from cohortwatch.functions.gpa import low_performance_label
from cohortwatch.learning.grouped_logistic import fit_per_group
from cohortwatch.operators.features import compute_numeric_statistics, value_counts
from cohortwatch.operators.history import LOW_PERFORMANCE_QUANTILE
from cohortwatch.operators.joins import skew_lookup_join
from cohortwatch.operators.quantiles import grouped_quantiles
from cohortwatch.schemas import (
    GPA_BY_LEVEL,
    GPA_COLUMNS,
    RECORD_KEY,
    Features,
    require_columns,
)
from cohortwatch.sources.outputs import Run, new_run

_GROUP_COLUMN = "institution"


def train_per_institution(
    records: DataFrame, output_dir: str, key: Sequence[str] = RECORD_KEY
) -> Run:
    """Fit a class-balanced logistic model on each institution's own GPAs and lower quartile.

    Saves ``profiles``, with each institution's boundary and feature statistics; ``models``,
    which adds the coefficients on the standardised scale; and ``untrainable``, with the reason
    NO_TARGET, NO_GPA or ONE_CLASS. A GPA that an institution never records has no coefficient.
    """
    require_columns(records, [*key, _GROUP_COLUMN, *GPA_COLUMNS, "final_cgpa"])
    labelled_df = records.filter(F.col("final_cgpa").isNotNull())
    with new_run(records.sparkSession, output_dir) as run:
        with cached(
            value_counts(labelled_df, Features(GPA_COLUMNS), by=[_GROUP_COLUMN])
        ) as counts_df:
            profiles_df = run.write_table(
                "profiles", _build_profiles(labelled_df, counts_df)
            )

        valid_profiles_df = profiles_df.filter(F.col("statistics").isNotNull())
        training_df = skew_lookup_join(
            labelled_df, valid_profiles_df, [_GROUP_COLUMN], identity=key, how="inner"
        ).withColumns(
            {
                "low_performance": low_performance_label(
                    F.col("final_cgpa"), F.col("q25")
                ),
                **{name: _standardise_feature(name) for name in GPA_COLUMNS},
            }
        )
        fitted_df = fit_per_group(
            training_df, _GROUP_COLUMN, key, GPA_COLUMNS, "low_performance"
        )
        models_df = run.write_table(
            "models", _expand_coefficients(profiles_df.join(fitted_df, _GROUP_COLUMN))
        )
        run.write_table(
            "untrainable",
            _find_untrainable_institutions(records, profiles_df, models_df),
        )
    return run


def _build_profiles(labelled_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    map_entry = F.struct("feature", F.struct("fill_number", "mean", "scale"))
    statistics_df = (
        compute_numeric_statistics(counts_df, by=[_GROUP_COLUMN])
        .groupBy(_GROUP_COLUMN)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("statistics"))
    )
    quantiles = {"q25": LOW_PERFORMANCE_QUANTILE}
    thresholds_df = grouped_quantiles(
        labelled_df, [_GROUP_COLUMN], "final_cgpa", quantiles
    )
    return thresholds_df.join(statistics_df, _GROUP_COLUMN, "left")


def _feature_statistics(name: str) -> Column:
    return F.try_element_at("statistics", F.lit(name))


def _standardise_feature(name: str) -> Column:
    """Impute and standardise a GPA per institution, using a neutral 0 if it is never recorded."""
    stats = _feature_statistics(name)
    imputed = F.coalesce(F.col(name), stats["fill_number"])
    return F.coalesce((imputed - stats["mean"]) / stats["scale"], F.lit(0.0))


def _expand_coefficients(fitted_df: DataFrame) -> DataFrame:
    coefficients = {
        f"coef_{level}": F.when(
            _feature_statistics(name).isNotNull(), F.col("coefficients")[index]
        )
        for index, (level, name) in enumerate(GPA_BY_LEVEL.items())
    }
    return fitted_df.withColumns(coefficients).drop("coefficients")


def _find_untrainable_institutions(
    records: DataFrame, profiles_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    reason = (
        F.when(F.col("records").isNull(), "NO_TARGET")
        .when(F.col("statistics").isNull(), "NO_GPA")
        .otherwise("ONE_CLASS")
    )
    untrained_df = (
        records.select(_GROUP_COLUMN)
        .distinct()
        .join(models_df, _GROUP_COLUMN, "left_anti")
    )
    return untrained_df.join(profiles_df, _GROUP_COLUMN, "left").select(
        _GROUP_COLUMN, reason.alias("reason")
    )
