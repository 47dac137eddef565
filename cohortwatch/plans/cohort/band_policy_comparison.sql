WITH students AS (
    SELECT DISTINCT *,
        (SELECT quantile_cont(final_cgpa, 0.25) FROM graduates) AS q25,
        (SELECT quantile_cont(final_cgpa, 0.5) FROM graduates) AS q50
    FROM assessments
),
screened AS (
    SELECT *,
        CASE
            WHEN predicted_final_cgpa <= q25 OR low_performance_probability >= 0.80e0
                THEN 'CRITICAL'
            WHEN predicted_final_cgpa <= (q25 + q50) / 2 OR low_performance_probability >= 0.60e0
                THEN 'HIGH'
            WHEN predicted_final_cgpa <= q50 OR low_performance_probability >= 0.35e0
                OR gpa_300 - gpa_100 <= -0.30e0 THEN 'MODERATE'
            ELSE 'LOW'
        END AS risk_level
    FROM students
),
counts AS (
    SELECT
        CASE
            WHEN low_performance_probability < 0.35e0 THEN 'LOW'
            WHEN low_performance_probability < 0.60e0 THEN 'MODERATE'
            WHEN low_performance_probability < 0.80e0 THEN 'HIGH'
            WHEN low_performance_probability >= 0.80e0 THEN 'CRITICAL'
        END AS live_level,
        risk_level AS composite_level, count(*) AS assessments
    FROM screened
    GROUP BY ALL
),
pairs AS (
    SELECT live_level, unnest(['LOW', 'MODERATE', 'HIGH', 'CRITICAL']) AS composite_level
    FROM (SELECT unnest(['LOW', 'MODERATE', 'HIGH', 'CRITICAL']) AS live_level)
)
SELECT live_level, composite_level, coalesce(assessments, 0) AS assessments
FROM pairs LEFT JOIN counts USING (live_level, composite_level)
