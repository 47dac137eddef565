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
SELECT assessed_at::DATE AS assessed_on,
    count(*) FILTER (risk_level = 'LOW') AS low,
    count(*) FILTER (risk_level = 'MODERATE') AS moderate,
    count(*) FILTER (risk_level = 'HIGH') AS high,
    count(*) FILTER (risk_level = 'CRITICAL') AS critical,
    count(*) FILTER (risk_level IS NULL) AS unscored
FROM screened
GROUP BY assessed_on
