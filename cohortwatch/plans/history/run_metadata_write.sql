SELECT count(final_cgpa) AS records, min(q25) AS low_performance_cgpa_threshold,
    quantile_cont(final_cgpa, 0.5) AS median_cgpa,
    quantile_cont(final_cgpa, 0.75) AS upper_quartile_cgpa,
    count(*) FILTER (final_cgpa <= q25) AS low_performance_cases,
    avg((final_cgpa <= q25)::INTEGER) AS low_performance_prevalence,
    [feature FOR feature IN [
        CASE WHEN count(programme) > 0 THEN 'programme' END,
        CASE WHEN count(entry_year) > 0 THEN 'entry_year' END,
        CASE WHEN count(gpa_100) > 0 THEN 'gpa_100' END,
        CASE WHEN count(gpa_200) > 0 THEN 'gpa_200' END,
        CASE WHEN count(gpa_300) > 0 THEN 'gpa_300' END
    ] IF feature IS NOT NULL] AS features
FROM (SELECT *, (SELECT quantile_cont(final_cgpa, 0.25) FROM graduates) AS q25 FROM graduates)
