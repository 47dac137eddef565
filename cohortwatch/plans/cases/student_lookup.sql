WITH records AS (
    SELECT DISTINCT assessment_id, programme, low_performance_probability,
        coalesce(
            nullif(regexp_replace(student_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
            'UNASSIGNED'
        ) AS student_id
    FROM assessments
)
SELECT student_id, count(*) OVER (PARTITION BY student_id) AS assessments, assessment_id, programme,
    low_performance_probability, student_id IN (SELECT student_id FROM live_cases) AS on_watchlist
FROM records
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY assessment_id) = 1
