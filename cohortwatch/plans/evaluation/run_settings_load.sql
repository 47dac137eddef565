WITH readable AS (
    SELECT *, CASE WHEN json_valid(results_json) THEN results_json END AS doc
    FROM model_runs
    WHERE json_valid(results_json) AND regexp_matches(results_json, '^\s*\{')
)
SELECT institution, run_id,
    coalesce((doc ->> 'records')::BIGINT, 0) AS records,
    coalesce((doc ->> 'low_performance_cgpa_threshold')::DOUBLE, 0) AS q25,
    coalesce((doc ->> 'median_cgpa')::DOUBLE, 0) AS q50,
    coalesce((doc ->> 'upper_quartile_cgpa')::DOUBLE, 0) AS q75,
    coalesce((doc ->> 'selected_classifier_probability_threshold')::DOUBLE, 0.5)
        AS probability_threshold,
    coalesce(doc ->> '$.features[*]', []) AS features,
    coalesce(doc ->> 'selected_classifier', 'N/A') AS selected_classifier,
    coalesce(doc ->> 'selected_regressor', 'N/A') AS selected_regressor
FROM readable
QUALIFY row_number() OVER (PARTITION BY institution ORDER BY finished_at DESC, run_id DESC) = 1
