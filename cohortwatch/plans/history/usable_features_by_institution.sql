SELECT institution, count(*) AS records, count(final_cgpa) AS labelled,
    concat_ws(
        ', ',
        CASE WHEN count(programme) > 0 THEN 'programme' END,
        CASE WHEN count(entry_year) > 0 THEN 'entry_year' END,
        CASE WHEN count(gpa_100) > 0 THEN 'gpa_100' END,
        CASE WHEN count(gpa_200) > 0 THEN 'gpa_200' END,
        CASE WHEN count(gpa_300) > 0 THEN 'gpa_300' END
    ) AS features,
    CASE
        WHEN count(coalesce(gpa_100, gpa_200, gpa_300)) = 0 THEN 'NO_GPA'
        WHEN count(final_cgpa) = 0 THEN 'NO_TARGET'
        ELSE 'USABLE'
    END AS verdict
FROM graduates
GROUP BY institution
