WITH pairs (track, outcome, prediction) AS (
    SELECT 'gpa', final_cgpa, predicted_final_cgpa FROM (SELECT DISTINCT * FROM assessments)
    UNION ALL
    SELECT 'course', g3, raw_grade FROM course_assessments
),
compared AS (
    SELECT track, outcome, prediction - outcome AS miss FROM pairs WHERE miss IS NOT NULL
)
SELECT track, count(miss) AS records,
    CASE
        WHEN count(miss) < 2 THEN NULL
        WHEN min(outcome) = max(outcome) THEN (max(abs(miss)) = 0)::DOUBLE
        ELSE 1 - avg(miss * miss) / var_pop(outcome)
    END AS r2,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (VALUES ('gpa'), ('course')) AS tracks (track) LEFT JOIN compared USING (track)
GROUP BY track
