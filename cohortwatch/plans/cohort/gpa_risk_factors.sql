WITH students AS (
    SELECT DISTINCT *,
        (SELECT quantile_cont(final_cgpa, 0.25) FROM graduates) AS q25,
        coalesce(gpa_100, gpa_200, gpa_300) AS first_gpa,
        coalesce(gpa_300, gpa_200, gpa_100) AS last_gpa
    FROM assessments
),
factors (assessment_id, factor, study_level, gpa) AS (
    SELECT assessment_id, 'GPA_LOW', 100, gpa_100 FROM students WHERE gpa_100 < q25
    UNION ALL
    SELECT assessment_id, 'GPA_LOW', 200, gpa_200 FROM students WHERE gpa_200 < q25
    UNION ALL
    SELECT assessment_id, 'GPA_LOW', 300, gpa_300 FROM students WHERE gpa_300 < q25
    UNION ALL
    SELECT assessment_id, 'DECLINING', NULL, NULL FROM students WHERE last_gpa < first_gpa - 0.25e0
    UNION ALL
    SELECT assessment_id, 'IMPROVING', NULL, NULL FROM students WHERE last_gpa > first_gpa + 0.25e0
)
SELECT assessment_id,
    row_number() OVER (PARTITION BY assessment_id ORDER BY study_level NULLS LAST)::INTEGER
        AS position,
    coalesce(factor, 'NONE') AS factor, study_level, gpa
FROM students LEFT JOIN factors USING (assessment_id)
