WITH lines AS (
    SELECT student_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS line_no,
        unnest([
            'programme', 'gpa_100', 'gpa_200', 'gpa_300', 'predicted_final_cgpa',
            'low_performance_probability', 'gpa_change'
        ]) AS field,
        unnest([
            programme, printf('%.2f', gpa_100), printf('%.2f', gpa_200), printf('%.2f', gpa_300),
            printf('%.2f', predicted_final_cgpa),
            printf('%.1f%%', low_performance_probability * 100),
            printf(
                '%+.2f', coalesce(gpa_300, gpa_200, gpa_100) - coalesce(gpa_100, gpa_200, gpa_300)
            )
        ]) AS shown
    FROM live_cases
)
SELECT * FROM lines WHERE shown IS NOT NULL
