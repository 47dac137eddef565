WITH found AS (
    SELECT record_id,
        concat_ws(
            ' | ',
            CASE WHEN g2 >= 12 THEN 'G2_STRONG' END,
            CASE WHEN g1 >= 12 THEN 'G1_STRONG' END,
            CASE WHEN absences <= 2 THEN 'ABSENCE_LOW' END,
            CASE WHEN studytime >= 3 THEN 'STUDY_STEADY' END,
            CASE WHEN failures = 0 THEN 'NO_FAILURES' END,
            CASE WHEN higher = 'yes' THEN 'AIMS_HIGHER' END
        ) AS strengths
    FROM course_records
)
SELECT *, if(strengths = '', 0, len(string_split(strengths, ' | ')))::INTEGER AS strength_count
FROM found
