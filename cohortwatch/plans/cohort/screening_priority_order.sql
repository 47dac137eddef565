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
SELECT assessment_id,
    row_number() OVER (ORDER BY low_performance_probability DESC NULLS LAST, assessment_id)
        AS position,
    low_performance_probability, risk_level,
    CASE risk_level
        WHEN 'LOW' THEN 'ROUTINE'
        WHEN 'HIGH' THEN 'PRIORITY'
        WHEN 'CRITICAL' THEN 'URGENT'
        ELSE 'MONITOR'
    END AS intervention_priority
FROM screened
