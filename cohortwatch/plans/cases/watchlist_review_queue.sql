WITH chosen AS (
    SELECT *,
        (SELECT quantile_cont(final_cgpa, 0.25) FROM graduates) AS q25,
        coalesce(gpa_100, gpa_200, gpa_300) AS first_gpa,
        coalesce(gpa_300, gpa_200, gpa_100) AS last_gpa
    FROM live_cases
    WHERE risk_level IN ('HIGH', 'CRITICAL')
)
SELECT student_id,
    row_number() OVER (ORDER BY risk_level, low_performance_probability DESC NULLS LAST, student_id)
        AS position,
    programme, risk_level, low_performance_probability,
    if(risk_level = 'CRITICAL', 'URGENT', 'PRIORITY') AS intervention_priority,
    concat_ws(
        ' | ',
        CASE risk_level
            WHEN 'CRITICAL' THEN 'IMMEDIATE_REVIEW | SUPPORT_PLAN'
            WHEN 'HIGH' THEN 'PRIORITY_CONSULT | REMEDIAL'
            WHEN 'MODERATE' THEN 'MONITOR_NEXT | SUPPORT_WEAK_COURSES'
            ELSE 'ROUTINE'
        END,
        CASE WHEN last_gpa < first_gpa - 0.25e0 THEN 'REVIEW_DECLINE' END,
        CASE WHEN gpa_100 < q25 OR gpa_200 < q25 OR gpa_300 < q25 THEN 'REVIEW_LOW_GPA' END
    ) AS recommended_action
FROM chosen
