WITH students AS (
    SELECT *,
        (SELECT quantile_cont(final_cgpa, 0.25) FROM graduates) AS q25,
        (SELECT quantile_cont(final_cgpa, 0.5) FROM graduates) AS q50
    FROM live_cases
),
points AS (
    SELECT student_id, unnest([100, 200, 300]) AS level, unnest([gpa_100, gpa_200, gpa_300]) AS gpa
    FROM live_cases
),
ends AS (
    SELECT student_id, min(level) AS first_level, arg_min(gpa, level) AS first_gpa,
        max(level) AS last_level, arg_max(gpa, level) AS last_gpa
    FROM points
    WHERE gpa IS NOT NULL
    GROUP BY student_id
)
SELECT student_id, first_level, first_gpa, last_level, last_gpa, last_gpa - first_gpa AS gpa_change,
    CASE
        WHEN gpa_change >= 0.30e0 THEN 'IMPROVING'
        WHEN gpa_change <= -0.30e0 THEN 'DECLINING'
        WHEN gpa_change IS NOT NULL THEN 'STABLE'
    END AS trajectory,
    CASE
        WHEN last_gpa <= q25 THEN 'AT_OR_BELOW_Q25'
        WHEN last_gpa <= q50 THEN 'AT_OR_BELOW_MEDIAN'
        WHEN last_gpa IS NOT NULL THEN 'ABOVE_MEDIAN'
    END AS standing,
    CASE WHEN last_gpa <= q25 THEN q25 WHEN last_gpa IS NOT NULL THEN q50 END AS boundary
FROM students LEFT JOIN ends USING (student_id)
