WITH latest AS (
    SELECT * FROM adviser_decisions
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY decision_id DESC) = 1
)
SELECT student_id, student_name, programme, risk_level AS warning_level,
    low_performance_probability, predicted_final_cgpa,
    CASE risk_level
        WHEN 'HIGH' THEN 'PRIORITY'
        WHEN 'CRITICAL' THEN 'URGENT'
        ELSE 'MONITOR'
    END AS intervention_priority,
    selected_intervention, follow_up, status, adviser_note
FROM latest JOIN live_cases USING (student_id)
WHERE risk_level IN ('MODERATE', 'HIGH', 'CRITICAL')
