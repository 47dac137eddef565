WITH judged AS (
    SELECT followup_id, student_id, intervention, risk_level,
        coalesce(previous_gpa, gpa_300, gpa_200, gpa_100, 1.80e0) AS previous_gpa, current_gpa,
        current_gpa - coalesce(previous_gpa, gpa_300, gpa_200, gpa_100, 1.80e0) AS gpa_change,
        followup_note
    FROM followups LEFT JOIN live_cases USING (student_id)
)
SELECT followup_id, student_id, intervention, previous_gpa, current_gpa, gpa_change,
    CASE
        WHEN gpa_change >= 0.30e0 THEN 'IMPROVING'
        WHEN gpa_change <= -0.30e0 THEN 'DECLINING'
        WHEN gpa_change IS NOT NULL THEN 'STABLE'
    END AS progress_status,
    followup_note
FROM judged
