WITH finished AS (
    SELECT DISTINCT assessment_id, programme, low_performance_probability AS probability,
        coalesce(final_cgpa <= (SELECT quantile_cont(final_cgpa, 0.25) FROM graduates), false)
            AS positive
    FROM assessments
    WHERE final_cgpa IS NOT NULL AND low_performance_probability IS NOT NULL
),
counts AS (
    SELECT if(grouping(programme) = 1, 'all', 'programme') AS scope, programme,
        count(*) FILTER (NOT positive AND probability < 0.5) AS tn,
        count(*) FILTER (NOT positive AND probability >= 0.5) AS fp,
        count(*) FILTER (positive AND probability < 0.5) AS fn,
        count(*) FILTER (positive AND probability >= 0.5) AS tp
    FROM finished
    GROUP BY ROLLUP (programme)
    HAVING count(*) > 0
)
SELECT *, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM counts
