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
    FROM cells JOIN uploads USING (upload_id)
    WHERE list_contains(header_names, column_name)
    GROUP BY upload_id
),
report AS (
    SELECT upload_id, coalesce(row_count, 0) AS row_count,
        coalesce(array_to_string([
            required FOR required IN ['programme', 'gpa_100', 'gpa_200', 'gpa_300']
            IF NOT list_contains(header_names, required)
        ], ', '), '') AS missing_columns,
        coalesce(duplicate_rows, 0) AS duplicate_rows,
        coalesce(missing_values, 0) AS missing_values,
        coalesce(out_of_range, 0) AS out_of_range,
        coalesce(not_numeric, 0) AS not_numeric
    FROM uploads LEFT JOIN sizes USING (upload_id) LEFT JOIN findings USING (upload_id)
)
SELECT *,
    CASE
        WHEN missing_columns <> '' THEN 'MISSING_COLUMNS'
        WHEN out_of_range > 0 THEN 'OUT_OF_RANGE'
        WHEN not_numeric > 0 THEN 'NOT_NUMERIC'
        WHEN duplicate_rows > 0 OR missing_values > 0 THEN 'WARNING'
        ELSE 'CLEAN'
    END AS verdict
FROM report
