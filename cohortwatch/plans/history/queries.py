"""Queries over ``graduates`` and the registry's ``sheet_rows``."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.execution import checkpoint_reliably
from cohortwatch.jobs.ingest import load_history
from cohortwatch.operators import features, history, sampling
from cohortwatch.operators.grouping import aggregate_with_total, with_scopes
from cohortwatch.operators.joins import skew_lookup_join
from cohortwatch.operators.quantiles import grouped_quantiles
from cohortwatch.schemas import GPA_BY_LEVEL, GPA_FEATURES, RECORD_KEY
from cohortwatch.session import new_scratch_path
from cohortwatch.sources.outputs import new_run
from cohortwatch.sources.run_metadata import COHORT_STATS_SCHEMA
from cohortwatch.sources.tables import read_assessments, read_table

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def sheet_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's header-to-field mapping and whether the sheet is usable."""
    return history.check_sheet_usability(
        read_table(spark, data_dir, "sheet_rows"), ["sheet_id"]
    )


def gpa_history_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise registry sheets with differing headers into one typed training table."""
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    output_dir = output_dir or new_scratch_path(spark, "history")
    return load_history(sheet_rows_df, ["sheet_id"], output_dir).table("history")


def usable_features_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each institution's feature coverage and whether it is sufficient to train a model."""
    return history.compute_feature_coverage(
        read_table(spark, data_dir, "graduates"), by="institution"
    )


def label_bottom_quartile(
    spark: SparkSession,
    data_dir: str,
    quantile: float = history.LOW_PERFORMANCE_QUANTILE,
) -> DataFrame:
    """Assign IDs to graduates with an outcome and flag those at or below the given quantile."""
    graduates_df = read_table(spark, data_dir, "graduates")
    boundary = history.compute_low_performance_boundary(graduates_df, quantile)
    labelled_df = history.assign_student_ids(
        history.label_outcomes(graduates_df, boundary), RECORD_KEY
    )
    q25 = F.lit(boundary).cast("double").alias("q25")
    return labelled_df.select(
        "record_id", "student_id", "final_cgpa", q25, "low_performance"
    )


def outcome_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of final CGPA, overall and per institution."""
    scoped_df = with_scopes(read_table(spark, data_dir, "graduates"), "institution")
    summary_quantiles = {"min_cgpa": 0.0, **_QUARTILES, "max_cgpa": 1.0}
    return grouped_quantiles(
        scoped_df, ["scope", "institution"], "final_cgpa", summary_quantiles
    )


def approx_outcome_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CGPA quartiles within 0.01% rank error in one scan, overall and per programme."""
    labelled_df = read_table(spark, data_dir, "graduates").filter(
        F.col("final_cgpa").isNotNull()
    )
    approx_quartiles = F.percentile_approx(
        "final_cgpa", list(_QUARTILES.values()), accuracy=10_000
    )
    quartile_cols = [
        approx_quartiles[index].alias(name) for index, name in enumerate(_QUARTILES)
    ]
    return aggregate_with_total(
        labelled_df, "programme", F.count("*").alias("records"), *quartile_cols
    )


def run_metadata_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cohort's quartiles, class balance and features as JSON, then read them back."""
    cohort_stats = history.describe_cohort(read_table(spark, data_dir, "graduates"))
    with new_run(spark, output_dir or new_scratch_path(spark, "cohort-facts")) as run:
        run.write_metadata(asdict(cohort_stats))
    return run.metadata_row(COHORT_STATS_SCHEMA)


def gpa_features_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, scale and encode current students' features with preprocessing fit on graduates."""
    labelled_df = read_table(spark, data_dir, "graduates").filter(
        F.col("final_cgpa").isNotNull()
    )
    counts_df = checkpoint_reliably(features.value_counts(labelled_df, GPA_FEATURES))
    statistics_df = features.compute_feature_statistics(counts_df)
    preprocessor = features.Preparation.from_statistics(
        statistics_df.collect(), GPA_FEATURES
    )
    category_index_df = features.index_categories(counts_df).select(
        F.col("text").alias("programme_filled"), F.col("place").alias("programme_slot")
    )
    preprocessed_df = read_assessments(spark, data_dir, *GPA_FEATURES.names).select(
        "assessment_id",
        *(
            preprocessor.standardised(name).alias(f"z_{level}")
            for level, name in GPA_BY_LEVEL.items()
        ),
        preprocessor.filled("programme").alias("programme_filled"),
    )
    return skew_lookup_join(
        preprocessed_df,
        category_index_df,
        ["programme_filled"],
        identity=["assessment_id"],
    )


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, stratified 80/20 train/test split of the labelled graduates."""
    labelled_df = history.build_labelled_cohort(
        read_table(spark, data_dir, "graduates")
    )
    split_df = sampling.with_train_test_split(
        labelled_df, RECORD_KEY, "low_performance", stratified=True
    )
    return split_df.select("record_id", "low_performance", "split")


def folds_stratified(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign labelled graduates to deterministic, stratified cross-validation folds."""
    labelled_df = history.build_labelled_cohort(
        read_table(spark, data_dir, "graduates")
    )
    folds_df = sampling.with_folds(
        labelled_df, RECORD_KEY, "low_performance", folds, stratified=True
    )
    return folds_df.select("record_id", "low_performance", "fold")


def folds_random(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Assign graduates with an outcome to deterministic, shuffled cross-validation folds."""
    labelled_df = read_table(spark, data_dir, "graduates").filter(
        F.col("final_cgpa").isNotNull()
    )
    folds_df = sampling.with_folds(
        labelled_df, RECORD_KEY, "final_cgpa", folds, stratified=False
    )
    return folds_df.select("record_id", "final_cgpa", "fold")
