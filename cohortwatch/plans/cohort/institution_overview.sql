WITH students AS (
    SELECT DISTINCT *,
        (SELECT quantile_cont(final_cgpa, 0.25) FROM graduates) AS q25,
        (SELECT quantile_cont(final_cgpa, 0.5) FROM graduates) AS q50
    FROM assessments
),
screened AS (
    SELECT *,
        CASE
            WHEN predicted_final_cgpa <= q25 OR low_performance_probability >= 0.80e0
                THEN 'CRITICAL'
            WHEN predicted_final_cgpa <= (q25 + q50) / 2 OR low_performance_probability >= 0.60e0
                THEN 'HIGH'
            WHEN predicted_final_cgpa <= q50 OR low_performance_probability >= 0.35e0
                OR gpa_300 - gpa_100 <= -0.30e0 THEN 'MODERATE'
            ELSE 'LOW'
        END AS risk_level
    FROM students
),
totals AS (
    SELECT count(*) AS screened, avg(predicted_final_cgpa) AS mean_predicted_cgpa,
        count(*) FILTER (risk_level = 'LOW') AS low,
        count(*) FILTER (risk_level = 'MODERATE') AS moderate,
        count(*) FILTER (risk_level = 'HIGH') AS high,
        count(*) FILTER (risk_level = 'CRITICAL') AS critical
    FROM screened
)
SELECT *, moderate + high + critical AS flagged, high + critical AS high_or_critical,
    coalesce(flagged / nullif(screened, 0), 0) AS flagged_rate,
    coalesce(critical / nullif(screened, 0), 0) AS critical_rate,
    CASE WHEN critical > 0 THEN 'critical' WHEN high > 0 THEN 'high' ELSE 'clear' END AS status
FROM totals
