SELECT school, subject, count(*) AS records,
    count(*) FILTER (g3 < 10) AS failed,
    count(*) FILTER (g3 >= 10 OR g3 IS NULL) AS passed,
    count(*) FILTER (g3 IS NULL) AS ungraded,
    failed / records AS prevalence, passed / records AS pass_rate
FROM course_records
GROUP BY school, subject
