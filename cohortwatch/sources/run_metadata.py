"""Parse the JSON metadata of GPA training runs: cohort statistics, settings and results.

``runs_df`` has one row per run: run_id, institution, finished_at and the ``results_json`` string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.grouping import latest_per_key

COHORT_STATS_SCHEMA = """
    records bigint, low_performance_cgpa_threshold double, median_cgpa double,
    upper_quartile_cgpa double, low_performance_cases bigint, low_performance_prevalence double,
    features array<string>
"""

# Scoring setting -> (JSON key, data type, default if missing or null).
_SETTING_SPECS = {
    "records": ("records", "bigint", 0),
    "q25": ("low_performance_cgpa_threshold", "double", 0.0),
    "q50": ("median_cgpa", "double", 0.0),
    "q75": ("upper_quartile_cgpa", "double", 0.0),
    "probability_threshold": (
        "selected_classifier_probability_threshold",
        "double",
        0.5,
    ),
    "features": ("features", "array<string>", []),
    "selected_classifier": ("selected_classifier", "string", "N/A"),
    "selected_regressor": ("selected_regressor", "string", "N/A"),
}

# Per task: the JSON key of its per-model results, and the path to each metric within a result.
_RESULT_KEYS = {
    "classifier": "classification_results",
    "regressor": "regression_results",
}
_METRIC_PATHS = {
    "classifier": {
        "cv_score": "cv_f1_mean",
        "threshold": "tuned_probability_threshold",
        **{
            name: f"tuned_threshold_metrics.{name}"
            for name in (
                "accuracy",
                "precision",
                "recall",
                "specificity",
                "f1",
                "roc_auc",
            )
        },
    },
    "regressor": {
        "cv_score": "cv_rmse_mean",
        **{name: name for name in ("test_r2", "test_rmse", "test_mae")},
    },
}


def _get_variant_field(variant: Column | str, path: str, data_type: str) -> Column:
    return F.try_variant_get(variant, f"$.{path}", data_type)


def _parse_results_json(runs_df: DataFrame) -> DataFrame:
    """Add ``document``: results_json as a variant if it is one complete JSON object, else null.

    The parser stops after the first value, so the text is wrapped in an array to detect trailing
    content. The array ends with the text's own hash, a sentinel the text cannot contain. The
    generator stops downstream filters from parsing again. Duplicate keys take the last value.
    """
    runs_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw_json = F.col("results_json")
    wrapped_json = F.concat(
        F.lit("["), raw_json, F.lit(',"'), F.sha2(raw_json, 256), F.lit('"]')
    )
    values = F.try_parse_json(wrapped_json).cast("array<variant>")
    parsed_df = runs_df.withColumn("values", F.explode(F.array(values)))
    is_single_value = F.get("values", 1).cast("string") == F.sha2(raw_json, 256)
    is_single_object = raw_json.rlike(r"\A\s*\{") & is_single_value
    return parsed_df.withColumn(
        "document", F.when(is_single_object, F.get("values", 0))
    )


def unreadable_runs(runs_df: DataFrame) -> DataFrame:
    """Return runs without valid JSON metadata, with a ``reason`` of MISSING or MALFORMED."""
    reason = F.when(F.col("results_json").isNull(), "MISSING").otherwise("MALFORMED")
    invalid_df = _parse_results_json(runs_df).filter(F.col("document").isNull())
    return invalid_df.select(
        "run_id", "institution", "finished_at", reason.alias("reason")
    )


def get_current_settings(runs_df: DataFrame) -> DataFrame:
    """Return the scoring settings from each institution's latest readable run."""
    setting_cols = [
        F.coalesce(
            _get_variant_field("document", key, data_type),
            F.lit(default).cast(data_type),
        ).alias(name)
        for name, (key, data_type, default) in _SETTING_SPECS.items()
    ]
    valid_df = _parse_results_json(runs_df).filter(F.col("document").isNotNull())
    settings_df = valid_df.select("institution", "run_id", "finished_at", *setting_cols)
    return latest_per_key(settings_df, ["institution"], ["finished_at", "run_id"]).drop(
        "finished_at"
    )


def compare_models(runs_df: DataFrame) -> DataFrame:
    """Return one row per readable run and model, with its metrics and a ``selected`` flag."""
    task_structs = [
        F.struct(
            F.lit(task).alias("task"),
            _get_variant_field("document", f"selected_{task}", "string").alias(
                "winner"
            ),
            _get_variant_field("document", key, "map<string, variant>").alias(
                "results"
            ),
        )
        for task, key in _RESULT_KEYS.items()
    ]
    models_df = (
        _parse_results_json(runs_df)
        .select("run_id", F.inline(F.array(*task_structs)))
        .select(
            "run_id", "task", "winner", F.explode("results").alias("model", "result")
        )
    )

    def extract_metric(name: str) -> Column:
        values_by_task = [
            F.when(
                F.col("task") == task,
                _get_variant_field("result", paths[name], "double"),
            )
            for task, paths in _METRIC_PATHS.items()
            if name in paths
        ]
        return F.coalesce(*values_by_task).alias(name)

    metric_names = dict.fromkeys(
        name for paths in _METRIC_PATHS.values() for name in paths
    )
    is_selected = F.col("model").eqNullSafe(F.col("winner")).alias("selected")
    return models_df.select(
        "run_id", "task", "model", is_selected, *map(extract_metric, metric_names)
    )
