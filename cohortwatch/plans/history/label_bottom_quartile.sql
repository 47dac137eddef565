SELECT record_id, printf('NG-STU-%04d', row_number() OVER (ORDER BY record_id)) AS student_id,
    final_cgpa, q25, (final_cgpa <= q25)::INTEGER AS low_performance
FROM (SELECT *, (SELECT quantile_cont(final_cgpa, 0.25) FROM graduates) AS q25 FROM graduates)
WHERE final_cgpa IS NOT NULL
