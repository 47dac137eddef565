WITH cells AS (
    SELECT row_id, column_name, upload_id, raw_value,
        CASE WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(raw_value) AS DOUBLE)
        END AS parsed_value
    FROM upload_rows
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (programme, gpa_100, gpa_200, gpa_300))
),
sizes AS (
    SELECT upload_id, count(*) AS row_count,
        count(*) - count(DISTINCT (
            student_id, student_name, programme, entry_year, gpa_100, gpa_200, gpa_300, remark
        )) AS duplicate_rows
    FROM upload_rows
    GROUP BY upload_id
),
findings AS (
    SELECT upload_id, count(*) - count(raw_value) AS missing_values,
        count(*) FILTER (column_name <> 'programme' AND parsed_value NOT BETWEEN 0 AND 5)
            AS out_of_range,
        count(raw_value) FILTER (column_name <> 'programme' AND parsed_value IS NULL)
            AS not_numeric
    FROM cells
    GROUP BY upload_id
)
SELECT * FROM sizes JOIN findings USING (upload_id)
