WITH latest AS (
    SELECT * FROM adviser_decisions
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY decision_id DESC) = 1
)
SELECT programme, risk_level, count(*) AS cases,
    count(*) FILTER (status IS NULL) AS undecided,
    count(*) FILTER (status <> 'Completed') AS ongoing,
    count(*) FILTER (status = 'Completed') AS completed,
    count(status) FILTER (student_id NOT IN (SELECT student_id FROM followups)) AS unchecked
FROM live_cases LEFT JOIN latest USING (student_id)
WHERE risk_level IN ('MODERATE', 'HIGH', 'CRITICAL')
GROUP BY programme, risk_level
