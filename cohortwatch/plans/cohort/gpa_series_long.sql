WITH points AS (
    SELECT DISTINCT assessment_id, student_id,
        unnest([100, 200, 300]) AS study_level, unnest([gpa_100, gpa_200, gpa_300]) AS gpa
    FROM assessments
)
SELECT assessment_id, study_level, student_id,
    row_number() OVER (PARTITION BY assessment_id ORDER BY study_level)::INTEGER AS point_no, gpa
FROM points
WHERE gpa IS NOT NULL
