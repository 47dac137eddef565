WITH graded AS (
    SELECT record_id, (g3 < 10)::INTEGER AS fail FROM course_records WHERE g3 IS NOT NULL
)
SELECT record_id, fail,
    count(*) OVER () / (count(DISTINCT fail) OVER () * count(*) OVER (PARTITION BY fail)) AS weight
FROM graded
