WITH extent AS (
    SELECT min(g3) - if(min(g3) = max(g3), 0.5e0, 0) AS lowest,
        greatest(max(g3) - min(g3), 1)::DOUBLE AS span
    FROM course_records
    HAVING count(g3) > 0
),
bins AS (SELECT unnest(range(20)) AS bin, lowest, span FROM extent),
binned AS (
    SELECT g3,
        least(floor((g3 - (SELECT lowest FROM extent)) * 20 / (SELECT span FROM extent)), 19) AS bin
    FROM course_records
    WHERE g3 IS NOT NULL
),
bands (place, band, fewest, most) AS (
    VALUES (1, '0-2', 0, 2), (2, '3-5', 3, 5), (3, '6-10', 6, 10), (4, '10+', 11, 100)
)
SELECT 'histogram' AS section, (bins.bin + 1)::INTEGER AS position, NULL::VARCHAR AS label,
    lowest + bins.bin * span / 20 AS lower_edge, count(g3) AS students, avg(g3) AS mean_g3
FROM bins LEFT JOIN binned ON bins.bin = binned.bin
GROUP BY bins.bin, lowest, span
UNION ALL
SELECT 'outcome', row_number() OVER (ORDER BY count(*) DESC, outcome)::INTEGER, outcome, NULL,
    count(*), avg(g3)
FROM (SELECT g3, CASE WHEN g3 >= 10 THEN 'Pass' ELSE 'Fail' END AS outcome FROM course_records)
GROUP BY outcome
UNION ALL
SELECT 'studytime', row_number() OVER (ORDER BY studytime)::INTEGER, studytime::VARCHAR, NULL,
    count(*), avg(g3)
FROM course_records
WHERE studytime IS NOT NULL
GROUP BY studytime
UNION ALL
SELECT 'absences', place, band, NULL, count(record_id), avg(g3)
FROM bands LEFT JOIN course_records ON absences BETWEEN fewest AND most
GROUP BY place, band
