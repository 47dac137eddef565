"""Queries over scored students with known outcomes, and over ``model_runs``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators import history, metrics
from cohortwatch.operators.grouping import aggregate_with_total, with_scopes
from cohortwatch.schemas import PREDICTED_CGPA, PROBABILITY
from cohortwatch.session import new_scratch_path
from cohortwatch.sources import run_metadata
from cohortwatch.sources.outputs import new_run
from cohortwatch.sources.tables import read_assessments, read_table

_LABEL_COLUMN = "low_performance"


def _load_labelled_assessments(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Scored assessments with an outcome, labelled by past students' lower quartile."""
    boundary = history.compute_low_performance_boundary(
        read_table(spark, data_dir, "graduates")
    )
    assessments_df = read_assessments(
        spark, data_dir, *columns, PROBABILITY, "final_cgpa"
    )
    return history.label_outcomes(
        assessments_df.filter(F.col(PROBABILITY).isNotNull()), boundary
    )


def classifier_metrics(
    spark: SparkSession, data_dir: str, threshold: float = metrics.DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the low-performance confusion matrix and metrics, overall and per programme."""
    metric_exprs = metrics.classification_metric_exprs(
        F.col(_LABEL_COLUMN), F.col(PROBABILITY), threshold
    )
    labelled_df = _load_labelled_assessments(spark, data_dir, "programme")
    return aggregate_with_total(
        labelled_df, "programme", *metrics.alias_metrics(metric_exprs)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the predicted probability, overall and per programme."""
    scoped_df = with_scopes(
        _load_labelled_assessments(spark, data_dir, "programme"), "programme"
    )
    return metrics.roc_auc(
        scoped_df, _LABEL_COLUMN, PROBABILITY, by=["scope", "programme"]
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's precision and recall at every probability threshold."""
    return metrics.precision_recall_curve(
        _load_labelled_assessments(spark, data_dir), _LABEL_COLUMN, PROBABILITY
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability threshold that maximises the F1 score."""
    return metrics.best_f1_threshold(
        _load_labelled_assessments(spark, data_dir), _LABEL_COLUMN, PROBABILITY
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared, RMSE and MAE for the CGPA and course grade predictions."""

    def compute_metrics(
        track: str, df: DataFrame, label_col: str, prediction_col: str
    ) -> DataFrame:
        metric_exprs = metrics.regression_metric_exprs(
            F.col(label_col), F.col(prediction_col)
        )
        non_null_df = df.dropna(subset=[label_col, prediction_col])
        return non_null_df.agg(
            F.lit(track).alias("track"), *metrics.alias_metrics(metric_exprs)
        )

    students_df = read_assessments(spark, data_dir, "final_cgpa", PREDICTED_CGPA)
    pupils_df = read_table(spark, data_dir, "course_assessments")
    return compute_metrics("gpa", students_df, "final_cgpa", PREDICTED_CGPA).union(
        compute_metrics("course", pupils_df, "g3", "raw_grade")
    )


def model_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per training run and model, and write unreadable runs to a separate table."""
    model_runs_df = read_table(spark, data_dir, "model_runs")
    with new_run(
        spark, output_dir or new_scratch_path(spark, "model-validation")
    ) as run:
        run.write_table("unreadable_runs", run_metadata.unreadable_runs(model_runs_df))
    return run_metadata.compare_models(model_runs_df)


def run_settings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each institution's current scoring settings, with defaults for missing keys."""
    return run_metadata.get_current_settings(read_table(spark, data_dir, "model_runs"))
