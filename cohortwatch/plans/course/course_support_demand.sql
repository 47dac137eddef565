WITH found AS (
    SELECT school, risk_score, count(*) OVER (PARTITION BY school) AS school_size,
        concat_ws(
            ' | ',
            CASE WHEN risk_score >= 0.60e0 THEN 'ADVISER_REVIEW' END,
            CASE WHEN failures > 0 THEN 'REMEDIAL' END,
            CASE WHEN absences > 5 THEN 'ATTENDANCE' END,
            CASE WHEN studytime < 2 THEN 'STUDY_PLAN' END,
            CASE WHEN g1 < 10 THEN 'REVISION' END,
            CASE WHEN g2 < 10 THEN 'TUTORING' END,
            CASE WHEN goout >= 4 THEN 'TIME_MANAGEMENT' END,
            CASE WHEN health <= 2 THEN 'WELFARE' END,
            CASE WHEN famrel <= 2 THEN 'FAMILY_SUPPORT' END
        ) AS needs
    FROM course_assessments
),
actions AS (
    SELECT *, unnest(string_split(coalesce(nullif(needs, ''), 'ROUTINE'), ' | ')) AS action
    FROM found
)
SELECT school, action, count(*) AS pupils, count(*) FILTER (risk_score >= 0.80e0) AS urgent,
    count(*) / school_size AS share
FROM actions
GROUP BY school, action, school_size
