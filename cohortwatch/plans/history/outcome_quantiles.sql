SELECT if(grouping(institution) = 1, 'all', 'institution') AS scope, institution,
    count(*) AS records, min(final_cgpa) AS min_cgpa,
    quantile_cont(final_cgpa, 0.25) AS q25,
    quantile_cont(final_cgpa, 0.5) AS q50,
    quantile_cont(final_cgpa, 0.75) AS q75,
    max(final_cgpa) AS max_cgpa
FROM graduates
WHERE final_cgpa IS NOT NULL
GROUP BY ROLLUP (institution)
HAVING count(*) > 0
