WITH numbers AS (
    SELECT record_id, g3 IS NOT NULL AS graded, feature, number::DOUBLE AS number
    FROM course_records UNPIVOT INCLUDE NULLS (number FOR feature IN (
        age, medu, fedu, traveltime, studytime, failures, famrel, freetime, goout, dalc, walc,
        health, absences, g1, g2
    ))
),
texts AS (
    SELECT record_id, g3 IS NOT NULL AS graded, feature, category
    FROM course_records UNPIVOT INCLUDE NULLS (category FOR feature IN (
        sex, school, address, famsize, pstatus, mjob, fjob, reason, guardian, schoolsup, famsup,
        paid, activities, nursery, higher, internet, romantic, subject
    ))
),
medians AS (
    SELECT feature, quantile_cont(number, 0.5) AS fill_number
    FROM numbers
    WHERE graded AND number IS NOT NULL
    GROUP BY feature
),
scalings AS (
    SELECT feature, fill_number, avg(coalesce(number, fill_number)) AS mean,
        coalesce(nullif(stddev_pop(coalesce(number, fill_number)), 0), 1) AS scale
    FROM numbers JOIN medians USING (feature)
    WHERE graded
    GROUP BY feature, fill_number
),
learned AS (
    SELECT feature, category, count(*) AS records
    FROM texts
    WHERE graded AND category IS NOT NULL
    GROUP BY feature, category
),
modes AS (
    SELECT feature, first(category ORDER BY records DESC, category) AS fill_text,
        count(*) AS categories
    FROM learned
    GROUP BY feature
),
slots AS (
    SELECT feature, category,
        row_number() OVER (ORDER BY list_position([
            'age', 'medu', 'fedu', 'traveltime', 'studytime', 'failures', 'famrel', 'freetime',
            'goout', 'dalc', 'walc', 'health', 'absences', 'g1', 'g2', 'sex', 'school', 'address',
            'famsize', 'pstatus', 'mjob', 'fjob', 'reason', 'guardian', 'schoolsup', 'famsup',
            'paid', 'activities', 'nursery', 'higher', 'internet', 'romantic', 'subject'
        ], feature), category)::INTEGER - 1 AS slot
    FROM (SELECT feature, category FROM learned UNION ALL SELECT feature, NULL FROM scalings)
),
filled AS (
    SELECT record_id, feature, coalesce(category, fill_text) AS category
    FROM texts JOIN modes USING (feature)
)
SELECT record_id, slot, (coalesce(number, fill_number) - mean) / scale AS slot_value
FROM numbers JOIN scalings USING (feature) JOIN slots USING (feature)
UNION ALL
SELECT record_id, slot, 1 FROM filled JOIN slots USING (feature, category)
