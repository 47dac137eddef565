WITH latest AS (
    SELECT * FROM adviser_decisions
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY decision_id DESC) = 1
),
lines AS (
    SELECT student_id, unnest(range(1, 11))::INTEGER AS line_no,
        unnest([
            'student_name', 'programme', 'warning_level', 'low_performance_probability',
            'predicted_final_cgpa', 'intervention_priority', 'selected_intervention', 'follow_up',
            'status', 'adviser_note'
        ]) AS field,
        unnest([
            student_name, programme, risk_level,
            printf('%.1f%%', low_performance_probability * 100),
            printf('%.2f', predicted_final_cgpa),
            MAP {'MODERATE': 'MONITOR', 'HIGH': 'PRIORITY', 'CRITICAL': 'URGENT'}[risk_level],
            selected_intervention, follow_up, status, adviser_note
        ]) AS shown
    FROM latest JOIN live_cases USING (student_id)
    WHERE risk_level IN ('MODERATE', 'HIGH', 'CRITICAL')
)
SELECT * FROM lines WHERE shown IS NOT NULL
