WITH judged AS (
    SELECT followup_id, student_id, intervention, risk_level,
        coalesce(previous_gpa, gpa_300, gpa_200, gpa_100, 1.80e0) AS previous_gpa, current_gpa,
        current_gpa - coalesce(previous_gpa, gpa_300, gpa_200, gpa_100, 1.80e0) AS gpa_change,
        followup_note
    FROM followups LEFT JOIN live_cases USING (student_id)
),
latest AS (
    SELECT * FROM judged
    QUALIFY followup_id = max(followup_id) OVER (PARTITION BY student_id, intervention)
)
SELECT intervention, count(*) AS students,
    count(*) FILTER (gpa_change >= 0.30e0) AS improving,
    count(*) FILTER (abs(gpa_change) < 0.30e0) AS stable,
    count(*) FILTER (gpa_change <= -0.30e0) AS declining,
    avg(gpa_change) AS mean_change, improving / students AS improving_rate
FROM latest
GROUP BY intervention
