WITH found AS (
    SELECT entry_id, raw_grade,
        CASE
            WHEN risk_score < 0.30e0 THEN 1
            WHEN risk_score < 0.60e0 THEN 2
            WHEN risk_score < 0.80e0 THEN 3
            WHEN risk_score >= 0.80e0 THEN 4
        END AS band,
        concat_ws(
            ' | ',
            CASE WHEN g2 < 10 THEN 'G2_LOW' WHEN g2 < 12 THEN 'G2_BELOW_TARGET' END,
            CASE WHEN g1 < 10 THEN 'G1_LOW' END,
            CASE WHEN failures > 0 THEN 'PAST_FAILURES' END,
            CASE WHEN absences > 10 THEN 'ABSENCE_HIGH' END,
            CASE WHEN absences BETWEEN 6 AND 10 THEN 'ABSENCE_ELEVATED' END,
            CASE WHEN studytime < 2 THEN 'STUDY_LOW' END,
            CASE WHEN goout >= 4 THEN 'SOCIAL_HIGH' END,
            CASE WHEN health <= 2 THEN 'HEALTH_LOW' END,
            CASE WHEN famrel <= 2 THEN 'FAMILY_LOW' END
        ) AS signs,
        concat_ws(
            ' | ',
            CASE WHEN risk_score >= 0.60e0 THEN 'ADVISER_REVIEW' END,
            CASE WHEN failures > 0 THEN 'REMEDIAL' END,
            CASE WHEN absences > 5 THEN 'ATTENDANCE' END,
            CASE WHEN studytime < 2 THEN 'STUDY_PLAN' END,
            CASE WHEN g1 < 10 THEN 'REVISION' END,
            CASE WHEN g2 < 10 THEN 'TUTORING' END,
            CASE WHEN goout >= 4 THEN 'TIME_MANAGEMENT' END,
            CASE WHEN health <= 2 THEN 'WELFARE' END,
            CASE WHEN famrel <= 2 THEN 'FAMILY_SUPPORT' END
        ) AS needs
    FROM course_assessments
)
SELECT entry_id,
    CASE WHEN raw_grade IS NOT NULL THEN least(greatest(raw_grade, 0), 20) END AS predicted_grade,
    ['LOW', 'MODERATE', 'HIGH', 'CRITICAL'][band] AS early_warning,
    ['LOW', 'MEDIUM', 'HIGH', 'URGENT'][band] AS intervention_priority,
    coalesce(nullif(signs, ''), 'NONE') AS risk_factors,
    coalesce(nullif(needs, ''), 'ROUTINE') AS interventions
FROM found
