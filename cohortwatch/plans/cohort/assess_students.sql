WITH students AS (
    SELECT DISTINCT *,
        (SELECT quantile_cont(final_cgpa, 0.25) FROM graduates) AS q25,
        (SELECT quantile_cont(final_cgpa, 0.5) FROM graduates) AS q50
    FROM assessments
),
screened AS (
    SELECT *,
        CASE
            WHEN low_performance_probability < 0.35e0 THEN 'LOW'
            WHEN low_performance_probability < 0.60e0 THEN 'MODERATE'
            WHEN low_performance_probability < 0.80e0 THEN 'HIGH'
            WHEN low_performance_probability >= 0.80e0 THEN 'CRITICAL'
        END AS risk_level,
        coalesce(gpa_100, gpa_200, gpa_300) AS first_gpa,
        coalesce(gpa_300, gpa_200, gpa_100) AS last_gpa
    FROM students
)
SELECT assessment_id,
    coalesce(
        nullif(regexp_replace(student_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
        'UNASSIGNED'
    ) AS student_id,
    coalesce(
        nullif(regexp_replace(student_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
        'Not provided'
    ) AS student_name,
    risk_level,
    concat_ws(
        ' | ',
        CASE
            WHEN last_gpa <= q25 THEN 'AT_OR_BELOW_Q25'
            WHEN last_gpa <= q50 THEN 'AT_OR_BELOW_MEDIAN'
            WHEN last_gpa IS NOT NULL THEN 'ABOVE_MEDIAN'
        END,
        CASE
            WHEN last_gpa - first_gpa >= 0.30e0 THEN 'IMPROVING'
            WHEN last_gpa - first_gpa <= -0.30e0 THEN 'DECLINING'
            WHEN last_gpa - first_gpa IS NOT NULL THEN 'STABLE'
        END
    ) AS risk_evidence,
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
FROM screened
