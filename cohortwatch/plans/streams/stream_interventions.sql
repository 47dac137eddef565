SELECT student_id, risk_level AS warning_level,
    count(DISTINCT decision_id) OVER (PARTITION BY student_id) AS decisions,
    decision_id, selected_intervention, follow_up, status
FROM adviser_decisions JOIN live_cases USING (student_id)
WHERE risk_level IN ('MODERATE', 'HIGH', 'CRITICAL')
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY decision_id DESC) = 1
