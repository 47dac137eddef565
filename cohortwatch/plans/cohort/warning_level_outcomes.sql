WITH screened AS (
    SELECT DISTINCT *,
        CASE
            WHEN low_performance_probability < 0.35e0 THEN 'LOW'
            WHEN low_performance_probability < 0.60e0 THEN 'MODERATE'
            WHEN low_performance_probability < 0.80e0 THEN 'HIGH'
            WHEN low_performance_probability >= 0.80e0 THEN 'CRITICAL'
        END AS risk_level
    FROM assessments
),
levels AS (SELECT unnest(['LOW', 'MODERATE', 'HIGH', 'CRITICAL']) AS risk_level),
totals AS (
    SELECT risk_level, count(assessment_id) AS assessments, count(final_cgpa) AS finished,
        count(*) FILTER (final_cgpa <= (SELECT quantile_cont(final_cgpa, 0.25) FROM graduates))
            AS low_outcomes,
        avg(low_performance_probability) FILTER (final_cgpa IS NOT NULL) AS mean_probability
    FROM levels LEFT JOIN screened USING (risk_level)
    GROUP BY risk_level
)
SELECT risk_level, assessments, finished, low_outcomes,
    low_outcomes / nullif(finished, 0) AS observed_rate, mean_probability
FROM totals
