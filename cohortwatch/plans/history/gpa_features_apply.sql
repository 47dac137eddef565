WITH labelled AS (SELECT * FROM graduates WHERE final_cgpa IS NOT NULL),
students AS (SELECT DISTINCT * FROM assessments),
past AS (
    SELECT feature, gpa, quantile_cont(gpa, 0.5) OVER (PARTITION BY feature) AS fill
    FROM labelled UNPIVOT INCLUDE NULLS (gpa FOR feature IN (gpa_100, gpa_200, gpa_300))
),
scalings AS (
    SELECT feature, fill, avg(coalesce(gpa, fill)) AS mean,
        coalesce(nullif(stddev_pop(coalesce(gpa, fill)), 0), 1) AS scale
    FROM past
    GROUP BY feature, fill
),
programmes AS (
    SELECT programme AS programme_filled, count(*) AS records,
        row_number() OVER (ORDER BY programme)::INTEGER - 1 AS programme_slot
    FROM labelled
    WHERE programme IS NOT NULL
    GROUP BY programme
),
prepared AS (
    SELECT assessment_id, feature, (coalesce(gpa, fill) - mean) / scale AS z,
        coalesce(
            programme,
            (SELECT programme_filled FROM programmes ORDER BY records DESC, 1 LIMIT 1)
        ) AS programme_filled
    FROM (FROM students UNPIVOT INCLUDE NULLS (gpa FOR feature IN (gpa_100, gpa_200, gpa_300)))
        LEFT JOIN scalings USING (feature)
)
SELECT assessment_id,
    min(z) FILTER (feature = 'gpa_100') AS z_100,
    min(z) FILTER (feature = 'gpa_200') AS z_200,
    min(z) FILTER (feature = 'gpa_300') AS z_300,
    programme_filled, programme_slot
FROM prepared LEFT JOIN programmes USING (programme_filled)
GROUP BY assessment_id, programme_filled, programme_slot
