WITH flagged AS (
    SELECT DISTINCT batch_id,
        coalesce(
            nullif(regexp_replace(student_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
            'UNASSIGNED'
        ) AS student
    FROM assessments
    WHERE low_performance_probability >= 0.35e0
)
SELECT batch_id, count(*) AS expected, count(student_id) AS verified,
    expected = verified AS complete
FROM flagged LEFT JOIN live_cases ON student = student_id
GROUP BY batch_id
