import pytest
from pyspark.sql import functions as F

from cohortwatch.operators import metrics
from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.plans.cohort.queries import approx_flagged_students
from cohortwatch.plans.evaluation.queries import classifier_metrics
from tests.support import assert_same_rows, load, pairwise_auc

SCORED_SCHEMA = "label int, score double"


def compute_classification_metrics(spark, rows, threshold=0.5):
    metric_exprs = metrics.classification_metric_exprs(
        F.col("label"), F.col("score"), threshold
    )
    return (
        create_literal_df(spark, rows, SCORED_SCHEMA)
        .agg(*metrics.alias_metrics(metric_exprs))
        .first()
    )


def test_metrics_are_derived_from_confusion_matrix(spark):
    rows = [(0, 0.1)] * 50 + [(0, 0.5)] * 10 + [(1, 0.49)] * 5 + [(1, 0.9)] * 35
    expected = (50, 10, 5, 35, 0.85, 35 / 45, 35 / 40, 50 / 60, 70 / 85)
    assert tuple(compute_classification_metrics(spark, rows)) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("counts", "ratios"),
    [
        (
            (264, 13, 4, 88),
            (0.95392954, 0.87128713, 0.95652174, 0.95306859, 0.91191710),
        ),
        (
            (268, 9, 10, 82),
            (0.94850949, 0.90109890, 0.89130435, 0.96750903, 0.89617486),
        ),
        ((270, 7, 9, 83), (0.95663957, 0.92222222, 0.90217391, 0.97472924, 0.91208791)),
    ],
)
def test_metrics_match_reference_values(spark, counts, ratios):
    confusion_cells = zip([(0, 0.0), (0, 1.0), (1, 0.0), (1, 1.0)], counts, strict=True)
    rows = [cell for cell, count in confusion_cells for _ in range(count)]
    assert tuple(compute_classification_metrics(spark, rows)) == pytest.approx(
        (*counts, *ratios), abs=1e-8
    )


def test_precision_and_f1_are_zero_without_predicted_positives(spark):
    actual = compute_classification_metrics(spark, [(1, 0.6), (0, 0.2)], threshold=0.7)
    assert (actual.precision, actual.recall, actual.f1) == (0, 0, 0)


def test_report_threshold_is_configurable(spark, sample_dir):
    overall = (
        classifier_metrics(spark, sample_dir, threshold=0.0)
        .where("scope = 'all'")
        .first()
    )
    assert (overall.tn, overall.fn, overall.recall) == (0, 0, 1)


@pytest.mark.parametrize(
    ("pairs", "r2"),
    [
        ([(1.0, 3.0), (3.0, 1.0), (9.0, None)], -3.0),
        ([(0.1, 0.1)] * 3, 1.0),
        ([(0.1, 0.1), (0.1, 0.2)], 0.0),
        ([(1.0, 1.0)], None),
    ],
)
def test_r2_edge_cases(spark, pairs, r2):
    metric_exprs = metrics.regression_metric_exprs(
        F.col("outcome"), F.col("prediction")
    )
    df = create_literal_df(spark, pairs, "outcome double, prediction double")
    assert df.agg(metric_exprs["r2"]).first()[0] == r2


def test_best_f1_breaks_ties_by_lowest_threshold(spark):
    df = create_literal_df(
        spark, [(1, 0.9), (0, 0.7), (0, 0.5), (1, 0.3), (0, 0.1)], SCORED_SCHEMA
    )
    assert metrics.best_f1_threshold(df, "label", "score").first().threshold == 0.3


def test_recall_is_one_without_positives(spark):
    df = create_literal_df(spark, [(0, 0.2), (0, 0.2), (0, 0.8)], SCORED_SCHEMA)
    curve_df = metrics.precision_recall_curve(df, "label", "score")
    assert_same_rows(curve_df, [(0.2, 3, 0, 0.0, 1.0), (0.8, 1, 0, 0.0, 1.0)])


def test_binned_auc_is_exact_for_tightly_clustered_scores(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 1500, NULL, 'spread') AS name",
        "IF(sin(id) + cos(id * 7) > 0, 1, 0) AS label",
        "0.3 + sin(id) * IF(id < 1500, 1e-7, 0.3) AS score",
    )
    auc_df = metrics.binned_roc_auc(df, "label", "score", ["name"])
    actual = {row.name or "crowded": row.roc_auc for row in auc_df.collect()}
    groups = df.toPandas().fillna("crowded").groupby("name")
    expected = {name: pairwise_auc(group.label, group.score) for name, group in groups}
    assert actual["crowded"] == pytest.approx(expected["crowded"], abs=1e-12)
    assert actual["spread"] == pytest.approx(expected["spread"], abs=0.005)


def test_approx_student_counts_are_within_five_percent(spark, larger_dir):
    log_pdf = load(larger_dir, "assessments").fillna(
        {"programme": "?", "student_id": ""}
    )
    log_pdf = log_pdf.assign(student_id=log_pdf.student_id.str.strip()).query(
        "student_id != ''"
    )
    rows = approx_flagged_students(spark, larger_dir).collect()
    assert len(rows) == log_pdf.programme.nunique() + 1
    for row in rows:
        group_pdf = log_pdf[
            (log_pdf.programme == (row.programme or "?")) | (row.scope == "all")
        ]
        flagged_pdf = group_pdf[group_pdf.low_performance_probability >= 0.35]
        assert row.students == pytest.approx(group_pdf.student_id.nunique(), rel=0.05)
        assert row.flagged_students == pytest.approx(
            flagged_pdf.student_id.nunique(), rel=0.05
        )
