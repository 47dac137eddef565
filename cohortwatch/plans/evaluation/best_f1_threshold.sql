WITH finished AS (
    SELECT DISTINCT assessment_id, programme, low_performance_probability AS probability,
        coalesce(final_cgpa <= (SELECT quantile_cont(final_cgpa, 0.25) FROM graduates), false)
            AS positive
    FROM assessments
    WHERE final_cgpa IS NOT NULL AND low_performance_probability IS NOT NULL
),
steps AS (
    SELECT DISTINCT probability AS threshold, count(*) OVER descending AS flagged,
        count(*) FILTER (positive) OVER descending AS true_positives,
        count(*) FILTER (positive) OVER () AS positives
    FROM finished
    WINDOW descending AS (ORDER BY probability DESC)
),
curve AS (
    SELECT threshold, flagged, true_positives, true_positives / flagged AS "precision",
        coalesce(true_positives / nullif(positives, 0), 1) AS recall
    FROM steps
)
SELECT threshold, "precision", recall,
    2 * "precision" * recall / ("precision" + recall + 1e-12) AS f1
FROM curve
UNION ALL
SELECT 0.5, NULL, NULL, NULL
ORDER BY f1 DESC NULLS LAST, threshold
LIMIT 1
