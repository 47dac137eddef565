WITH cells AS (
    FROM (SELECT upload_id, programme, gpa_100, gpa_200, gpa_300 FROM upload_rows)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (programme, gpa_100, gpa_200, gpa_300))
),
uploaded AS (
    SELECT
        upload_id,
        feature,
        if(feature = 'programme', cell, NULL) AS text,
        CASE
            WHEN feature <> 'programme'
                AND regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND try_cast(cell AS DOUBLE) BETWEEN 0 AND 5
            THEN try_cast(cell AS DOUBLE)
        END AS value
    FROM cells
),
cohort AS (FROM graduates WHERE final_cgpa IS NOT NULL),
training AS (
    SELECT feature, NULL AS text, value
    FROM cohort UNPIVOT (value FOR feature IN (gpa_100, gpa_200, gpa_300))
    UNION ALL
    SELECT 'programme', programme, NULL FROM cohort WHERE programme IS NOT NULL
),
own_shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY upload_id, feature) AS share
    FROM uploaded
    WHERE text IS NOT NULL OR value IS NOT NULL
    GROUP BY upload_id, feature, text, value
),
training_shares AS (
    SELECT *, -count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM training
    GROUP BY feature, text, value
),
differences AS (
    SELECT
        upload_id,
        feature,
        sum(share) AS here,
        sum(sum(share)) OVER (PARTITION BY upload_id, feature ORDER BY value) AS so_far
    FROM (
        FROM own_shares SEMI JOIN training USING (feature)
        UNION ALL BY NAME
        FROM (SELECT DISTINCT upload_id, feature FROM own_shares)
        JOIN training_shares USING (feature)
    )
    GROUP BY upload_id, feature, text, value
),
distances AS (
    SELECT
        upload_id,
        feature,
        if(feature = 'programme', sum(abs(here)) / 2, max(abs(so_far))) AS distance
    FROM differences
    GROUP BY upload_id, feature
),
described AS (
    SELECT
        upload_id,
        feature,
        count(text) + count(value) AS usable,
        count(*) - usable AS unusable,
        if(
            feature = 'programme',
            count(text) FILTER (text NOT IN (SELECT text FROM training WHERE text IS NOT NULL)),
            NULL
        ) AS unseen,
        avg(value) AS upload_mean
    FROM uploaded
    GROUP BY upload_id, feature
)
SELECT described.*, training_mean, distance
FROM described
LEFT JOIN (SELECT feature, avg(value) AS training_mean FROM training GROUP BY 1) USING (feature)
LEFT JOIN distances USING (upload_id, feature)
