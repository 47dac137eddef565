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
),
latest AS (
    SELECT * FROM adviser_decisions
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY decision_id DESC) = 1
),
interventions AS (
    SELECT student_id, selected_intervention, status
    FROM latest JOIN watchlist USING (student_id)
    WHERE risk_level IN ('MODERATE', 'HIGH', 'CRITICAL')
),
judged AS (
    SELECT followup_id, student_id, intervention, risk_level,
        coalesce(previous_gpa, gpa_300, gpa_200, gpa_100, 1.80e0) AS previous_gpa, current_gpa,
        current_gpa - coalesce(previous_gpa, gpa_300, gpa_200, gpa_100, 1.80e0) AS gpa_change,
        followup_note
    FROM followups LEFT JOIN watchlist USING (student_id)
),
progress AS (
    SELECT student_id, count(*) AS checks, arg_max(gpa_change, followup_id) AS gpa_change
    FROM judged
    GROUP BY student_id
)
SELECT student_id, risk_level, selected_intervention, status, coalesce(checks, 0) AS followups,
    gpa_change,
    CASE
        WHEN gpa_change >= 0.30e0 THEN 'IMPROVING'
        WHEN gpa_change <= -0.30e0 THEN 'DECLINING'
        WHEN gpa_change IS NOT NULL THEN 'STABLE'
    END AS progress_status
FROM watchlist LEFT JOIN interventions USING (student_id) LEFT JOIN progress USING (student_id)
