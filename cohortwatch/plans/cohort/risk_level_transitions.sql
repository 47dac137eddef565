WITH screened AS (
    SELECT DISTINCT assessment_id,
        nullif(regexp_replace(student_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
            AS student,
        CASE
            WHEN low_performance_probability < 0.35e0 THEN 'LOW'
            WHEN low_performance_probability < 0.60e0 THEN 'MODERATE'
            WHEN low_performance_probability < 0.80e0 THEN 'HIGH'
            WHEN low_performance_probability >= 0.80e0 THEN 'CRITICAL'
        END AS risk_level
    FROM assessments
),
moves AS (
    SELECT student, risk_level AS to_level,
        lag(risk_level) OVER (PARTITION BY student ORDER BY assessment_id) AS from_level
    FROM screened
    WHERE student IS NOT NULL AND risk_level IS NOT NULL
)
SELECT from_level, to_level, count(*) AS moves, count(DISTINCT student) AS students
FROM moves
WHERE from_level IS NOT NULL
GROUP BY from_level, to_level
