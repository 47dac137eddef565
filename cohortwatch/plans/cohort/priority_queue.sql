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
)
SELECT
    row_number() OVER (
        ORDER BY risk_level, low_performance_probability DESC NULLS LAST, assessment_id
    )::INTEGER AS position,
    assessment_id, student_id, programme, predicted_final_cgpa, low_performance_probability,
    risk_level
FROM screened
WHERE risk_level IN ('HIGH', 'CRITICAL')
QUALIFY position <= 15
