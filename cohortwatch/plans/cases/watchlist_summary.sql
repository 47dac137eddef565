SELECT (row_number() OVER (ORDER BY programme NULLS FIRST) - 1)::INTEGER AS position, programme,
    count(*) FILTER (risk_level IN ('MODERATE', 'HIGH', 'CRITICAL')) AS total,
    count(*) FILTER (risk_level = 'MODERATE') AS moderate,
    count(*) FILTER (risk_level = 'HIGH') AS high,
    count(*) FILTER (risk_level = 'CRITICAL') AS critical
FROM live_cases
GROUP BY ROLLUP (programme)
HAVING grouping(programme) = 1 OR programme IS NOT NULL
