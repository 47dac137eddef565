WITH judged AS (
    SELECT followup_id, student_id, intervention, risk_level,
        coalesce(previous_gpa, gpa_300, gpa_200, gpa_100, 1.80e0) AS previous_gpa, current_gpa,
        current_gpa - coalesce(previous_gpa, gpa_300, gpa_200, gpa_100, 1.80e0) AS gpa_change,
        followup_note
    FROM followups LEFT JOIN live_cases USING (student_id)
)
SELECT * EXCLUDE (followup_note) FROM judged WHERE gpa_change <= -0.30e0
