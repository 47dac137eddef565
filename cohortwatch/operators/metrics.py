"""Classification and regression evaluation metrics. Classification labels are 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.execution import checkpoint_reliably
from cohortwatch.operators.grouping import safe_divide
from cohortwatch.operators.joins import skew_lookup_join
from cohortwatch.operators.windows import group_sum, running_sum, with_windows

DEFAULT_THRESHOLD = 0.5

# Added to the F1 denominator during threshold search to avoid division by zero.
_F1_EPSILON = 1e-12


def classification_metric_exprs(
    label: Column, probability: Column, threshold: float = DEFAULT_THRESHOLD
) -> dict[str, Column]:
    """Return named aggregates for the confusion matrix and the metrics derived from it.

    Class 1 is the positive class and is predicted at or above the threshold. A metric with a
    zero denominator is 0.
    """
    actual = label == 1
    predicted = probability >= threshold
    tn = F.count_if(~actual & ~predicted)
    fp = F.count_if(~actual & predicted)
    fn = F.count_if(actual & ~predicted)
    tp = F.count_if(actual & predicted)
    return {
        "tn": tn,
        "fp": fp,
        "fn": fn,
        "tp": tp,
        "accuracy": safe_divide(tp + tn, tn + fp + fn + tp),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "specificity": safe_divide(tn, tn + fp),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def regression_metric_exprs(label: Column, prediction: Column) -> dict[str, Column]:
    """Return named aggregates (records, r2, rmse, mae) over rows where both values are non-null.

    r2 is null for fewer than two records. For constant labels it is 1 if there is no error and
    0 otherwise.
    """
    error = prediction - label
    scored_label = F.when(prediction.isNotNull(), label.cast("double"))
    record_count = F.count(error)
    mse = F.avg(error * error)
    r2 = (
        F.when(record_count < 2, None)
        .when(F.min(scored_label) == F.max(scored_label), (mse == 0).cast("double"))
        .otherwise(1 - F.try_divide(mse, F.var_pop(scored_label)))
    )
    return {
        "records": record_count,
        "r2": r2,
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
    }


def alias_metrics(metrics: dict[str, Column]) -> list[Column]:
    """Alias each metric expression with its name, for use in ``agg``."""
    return [metric.alias(name) for name, metric in metrics.items()]


def _class_counts(label_col: str) -> list[Column]:
    return [
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    ]


def _auc_aggregates() -> list[Column]:
    """Return class count and AUC aggregates over ascending scores. Tied pairs count as 0.5."""
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_so_far") - F.col("negatives") / 2)
    )
    auc = F.try_divide(u_statistic, positives.cast("double") * negatives)
    return [
        positives.alias("positives"),
        negatives.alias("negatives"),
        auc.alias("roc_auc"),
    ]


def roc_auc(
    rows: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the class counts and exact area under the ROC curve for each group.

    The AUC is null if either class is absent. Scores must not be null.
    """
    return _exact_auc(
        rows.groupBy(*by, score_col).agg(*_class_counts(label_col)), score_col, by
    )


def _exact_auc(
    score_counts_df: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    cumulative_df = with_windows(
        score_counts_df, by, [score_col], negatives_so_far=running_sum("negatives")
    )
    return cumulative_df.groupBy(*by).agg(*_auc_aggregates())


def binned_roc_auc(
    rows: DataFrame,
    label_col: str,
    probability_col: str,
    by: Sequence[str],
    tolerance: float = 0.005,
    num_bins: int = 4096,
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``tolerance``, shuffling only a histogram per group.

    Binning only affects pairs within a bin that has multiple distinct scores, each by at most
    0.5, so every group has a known error bound. Groups whose bound exceeds the tolerance fall
    back to the exact computation.
    """
    score = F.col(probability_col)
    histogram_df = rows.groupBy(
        *by, F.width_bucket(score, F.lit(0.0), F.lit(1.0), num_bins).alias("bin")
    ).agg(*_class_counts(label_col), (F.min(score) < F.max(score)).alias("mixed"))
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("bin")
    )
    ambiguous_pairs = F.sum(
        F.col("mixed").cast("double") * F.col("positives") * F.col("negatives")
    )
    within_tolerance = ambiguous_pairs / 2 <= F.sum("positives") * tolerance * F.sum(
        "negatives"
    )
    estimates_df = checkpoint_reliably(
        histogram_df.withColumn("negatives_so_far", cumulative_negatives)
        .groupBy(*by)
        .agg(*_auc_aggregates(), within_tolerance.alias("precise"))
    )

    accepted_df = estimates_df.filter("precise").drop("precise")
    fallback_groups_df = estimates_df.filter(~F.col("precise")).select(
        F.struct(*by).alias("_group")
    )
    if fallback_groups_df.isEmpty():
        return accepted_df
    score_counts_df = rows.groupBy(*by, probability_col).agg(
        *_class_counts(label_col), F.struct(*by).alias("_group")
    )
    fallback_counts_df = skew_lookup_join(
        score_counts_df,
        fallback_groups_df,
        ["_group"],
        identity=[*by, probability_col],
        how="left_semi",
    )
    return accepted_df.unionByName(_exact_auc(fallback_counts_df, probability_col, by))


def precision_recall_curve(
    rows: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Compute flagged, true_positives, precision and recall at each distinct score threshold.

    Recall is 1 if there are no positives.
    """
    score_counts_df = rows.groupBy(F.col(score_col).alias("threshold")).agg(
        *_class_counts(label_col)
    )
    cumulative_df = with_windows(
        score_counts_df,
        by=[],
        order=[-F.col("threshold")],
        flagged=running_sum(F.col("positives") + F.col("negatives")),
        true_positives=running_sum("positives"),
        all_positives=group_sum("positives"),
    )
    tp = F.col("true_positives")
    return cumulative_df.select(
        "threshold",
        "flagged",
        "true_positives",
        (tp / F.col("flagged")).alias("precision"),
        safe_divide(tp, F.col("all_positives"), if_undefined=1.0).alias("recall"),
    )


def best_f1_threshold(rows: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the threshold that maximises F1 and the metrics at that threshold.

    Ties resolve to the lowest threshold. For empty input the threshold is 0.5 and the metrics
    are null.
    """
    precision = F.col("precision")
    recall = F.col("recall")
    curve_df = precision_recall_curve(rows, label_col, score_col).withColumn(
        "f1", 2 * precision * recall / (precision + recall + _F1_EPSILON)
    )
    point = F.struct("threshold", "precision", "recall", "f1")
    best_df = curve_df.agg(
        F.max_by(point, F.struct("f1", -F.col("threshold"))).alias("best")
    )
    return best_df.select("best.*").fillna({"threshold": DEFAULT_THRESHOLD})
