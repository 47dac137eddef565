SELECT DISTINCT advised.student_id, live_cases.student_id IS NOT NULL AS has_case,
    coalesce(gpa_300, gpa_200, gpa_100, 1.80e0) AS baseline_gpa,
    CASE
        WHEN gpa_300 IS NOT NULL THEN 'gpa_300'
        WHEN gpa_200 IS NOT NULL THEN 'gpa_200'
        WHEN gpa_100 IS NOT NULL THEN 'gpa_100'
        ELSE 'default'
    END AS source
FROM adviser_decisions AS advised
    LEFT JOIN live_cases ON advised.student_id = live_cases.student_id
