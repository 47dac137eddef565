WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY row_id) AS row_no
    FROM upload_rows JOIN uploads USING (upload_id)
)
SELECT row_id, upload_id, row_no,
    if(list_contains(header_names, 'student_id'), student_id, printf('UPLOAD-%04d', row_no))
        AS student_id,
    if(list_contains(header_names, 'student_name'), student_name, 'Not provided') AS student_name
FROM numbered
