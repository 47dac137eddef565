WITH screened AS (
    SELECT DISTINCT *,
        CASE
            WHEN low_performance_probability < 0.35e0 THEN 'LOW'
            WHEN low_performance_probability < 0.60e0 THEN 'MODERATE'
            WHEN low_performance_probability < 0.80e0 THEN 'HIGH'
            WHEN low_performance_probability >= 0.80e0 THEN 'CRITICAL'
        END AS risk_level
    FROM assessments
)
SELECT batch_id, count(*) AS analysed, count(*) FILTER (risk_level <> 'LOW') AS flagged,
    count(*) FILTER (risk_level = 'HIGH') AS high,
    count(*) FILTER (risk_level = 'CRITICAL') AS critical
FROM screened
GROUP BY batch_id
