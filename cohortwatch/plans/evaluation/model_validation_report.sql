WITH readable AS (
    SELECT *, CASE WHEN json_valid(results_json) THEN results_json END AS doc
    FROM model_runs
    WHERE json_valid(results_json) AND regexp_matches(results_json, '^\s*\{')
),
classifiers AS (
    SELECT run_id, doc, unnest(json_keys(doc, '$.classification_results')) AS model,
        unnest(json_extract(doc, '$.classification_results.*')) AS result
    FROM readable
),
regressors AS (
    SELECT run_id, doc, unnest(json_keys(doc, '$.regression_results')) AS model,
        unnest(json_extract(doc, '$.regression_results.*')) AS result
    FROM readable
)
SELECT run_id, 'classifier' AS task, model,
    model IS NOT DISTINCT FROM (doc ->> 'selected_classifier') AS selected,
    (result ->> 'cv_f1_mean')::DOUBLE AS cv_score,
    (result ->> 'tuned_probability_threshold')::DOUBLE AS threshold,
    (result ->> '$.tuned_threshold_metrics.accuracy')::DOUBLE AS accuracy,
    (result ->> '$.tuned_threshold_metrics.precision')::DOUBLE AS "precision",
    (result ->> '$.tuned_threshold_metrics.recall')::DOUBLE AS recall,
    (result ->> '$.tuned_threshold_metrics.specificity')::DOUBLE AS specificity,
    (result ->> '$.tuned_threshold_metrics.f1')::DOUBLE AS f1,
    (result ->> '$.tuned_threshold_metrics.roc_auc')::DOUBLE AS roc_auc
FROM classifiers
UNION ALL BY NAME
SELECT run_id, 'regressor' AS task, model,
    model IS NOT DISTINCT FROM (doc ->> 'selected_regressor') AS selected,
    (result ->> 'cv_rmse_mean')::DOUBLE AS cv_score,
    (result ->> 'test_r2')::DOUBLE AS test_r2,
    (result ->> 'test_rmse')::DOUBLE AS test_rmse,
    (result ->> 'test_mae')::DOUBLE AS test_mae
FROM regressors
