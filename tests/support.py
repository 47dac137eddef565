"""Test helpers for comparing results, and single-machine reference implementations."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.plans import Query, get_equivalent_sql

TABLES = (
    "adviser_decisions",
    "assessments",
    "course_assessments",
    "course_records",
    "followups",
    "graduates",
    "live_cases",
    "model_runs",
    "sheet_rows",
    "source_files",
    "upload_rows",
    "uploads",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.collect()]


def evaluate(
    spark: SparkSession, expression: Column, schema: str, rows: Sequence
) -> list:
    """Evaluate the expression on each row, in order. Single-column rows may be passed as scalars."""
    records = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_literal_df(spark, records, schema)
        .select(expression)
        .collect()
    ]


def _sort_key(row: tuple) -> list:
    rounded_values = (
        float(f"{value:.6g}") if isinstance(value, float) else value for value in row
    )
    return [(False, 0) if value is None else (True, value) for value in rounded_values]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring row order and small floating-point differences."""
    actual_rows = sorted(collect_tuples(actual_df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, query: Query, data_dir: str) -> None:
    connection = connect(data_dir)
    expected = connection.sql(get_equivalent_sql(query))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(labels: Sequence, scores: Sequence) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2)


def rmse(outcomes: Sequence, predictions: Sequence) -> float:
    return float(
        np.sqrt(np.mean((np.asarray(outcomes) - np.asarray(predictions)) ** 2))
    )


def standardise(train_pdf: pd.DataFrame, input_pdf: pd.DataFrame) -> pd.DataFrame:
    """Impute and scale ``input_pdf`` with statistics from ``train_pdf``, dropping columns that are all null there."""
    train_pdf = train_pdf.dropna(axis=1, how="all")
    imputed_pdf = train_pdf.fillna(train_pdf.median())
    scale = imputed_pdf.std(ddof=0).where(imputed_pdf.nunique() > 1, 1.0)
    return (
        input_pdf[train_pdf.columns].fillna(train_pdf.median()) - imputed_pdf.mean()
    ) / scale


def fit_balanced_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the intercept and coefficients that minimise class-balanced, L2-regularised log loss."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    beta = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ beta))
        gradient = design_matrix.T @ (weights * (probs - labels)) + penalty @ beta
        hessian = (
            design_matrix.T @ (design_matrix * (weights * probs * (1 - probs))[:, None])
            + penalty
        )
        beta -= np.linalg.solve(hessian, gradient)
    return beta


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE and auto-broadcast disabled."""
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(rows.sparkSession, conf_overrides):
        partition_ids = rows.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def source_files(spark: SparkSession, contents: Sequence[bytes | None]) -> DataFrame:
    """Create a DataFrame of source files with the given contents and IDs starting at 1."""
    rows = [
        (file_id, f"file-{file_id}", data)
        for file_id, data in enumerate(contents, start=1)
    ]
    return create_literal_df(
        spark, rows, "file_id bigint, file_path string, file_bytes binary"
    )
