SELECT row_id, upload_id, min(row_id) OVER alike AS first_row_id,
    row_number() OVER alike - 1 AS copy_no
FROM upload_rows
WINDOW alike AS (
    PARTITION BY upload_id,
        student_id, student_name, programme, entry_year, gpa_100, gpa_200, gpa_300, remark
    ORDER BY row_id
)
QUALIFY copy_no > 0
