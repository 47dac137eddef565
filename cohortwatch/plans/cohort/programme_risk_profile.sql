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
profile AS (
    SELECT programme, count(student_id) AS students,
        avg(low_performance_probability) AS mean_probability,
        avg(predicted_final_cgpa) AS mean_predicted_cgpa,
        count(*) FILTER (risk_level <> 'LOW') AS flagged,
        count(*) FILTER (risk_level IN ('HIGH', 'CRITICAL')) AS high_or_critical,
        count(*) FILTER (risk_level <> 'LOW') / nullif(count(student_id), 0) AS attention_rate
    FROM screened
    GROUP BY programme
)
SELECT *,
    row_number() OVER (
        ORDER BY attention_rate DESC NULLS LAST, mean_probability DESC NULLS LAST,
            programme NULLS LAST
    )::INTEGER AS position
FROM profile
