WITH saved AS (
    SELECT *, NULL::BIGINT AS assessment_id FROM live_cases
    UNION ALL
    SELECT
        coalesce(
            nullif(regexp_replace(student_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
            'UNASSIGNED'
        ),
        coalesce(
            nullif(regexp_replace(student_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
            'Not provided'
        ),
        programme, gpa_100, gpa_200, gpa_300, predicted_final_cgpa, low_performance_probability,
        CASE
            WHEN low_performance_probability < 0.60e0 THEN 'MODERATE'
            WHEN low_performance_probability < 0.80e0 THEN 'HIGH'
            ELSE 'CRITICAL'
        END,
        assessment_id
    FROM assessments
    WHERE low_performance_probability >= 0.35e0
),
watchlist AS (
    SELECT * FROM saved
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY assessment_id DESC NULLS LAST) = 1
)
SELECT * FROM watchlist
