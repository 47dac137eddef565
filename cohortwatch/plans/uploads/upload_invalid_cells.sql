WITH cells AS (
    SELECT row_id, column_name, upload_id, raw_value,
        CASE WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(raw_value) AS DOUBLE)
        END AS parsed_value
    FROM upload_rows UNPIVOT (raw_value FOR column_name IN (gpa_100, gpa_200, gpa_300))
)
SELECT *, if(parsed_value IS NULL, 'NOT_NUMERIC', 'OUT_OF_RANGE') AS problem
FROM cells
WHERE parsed_value IS NULL OR parsed_value NOT BETWEEN 0 AND 5
