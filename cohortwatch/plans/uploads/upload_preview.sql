SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY row_id)::INTEGER AS position,
    row_id, student_id, student_name, programme, gpa_100, gpa_200, gpa_300
FROM upload_rows
QUALIFY position <= 15
