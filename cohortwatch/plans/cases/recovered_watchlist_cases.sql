WITH latest AS (
    SELECT nullif(regexp_replace(student_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
            AS student,
        assessment_id, low_performance_probability AS latest_probability
    FROM assessments
    WHERE low_performance_probability IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student ORDER BY assessment_id DESC) = 1
)
SELECT student_id, risk_level AS stored_level, assessment_id, latest_probability
FROM live_cases JOIN latest ON student = student_id
WHERE risk_level IN ('MODERATE', 'HIGH', 'CRITICAL') AND latest_probability < 0.35e0
