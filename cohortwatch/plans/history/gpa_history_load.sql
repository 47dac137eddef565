WITH fields (field_no, field, aliases) AS (
    VALUES
        (1, 'programme', ['programme', 'program', 'course of study', 'department']),
        (2, 'entry_year', ['entry year', 'year of entry', 'admission year']),
        (3, 'gpa_100', ['100 level gpa', '100l gpa', 'first year gpa', 'year 1 gpa', 'gpa 100']),
        (4, 'gpa_200', ['200 level gpa', '200l gpa', 'second year gpa', 'year 2 gpa', 'gpa 200']),
        (5, 'gpa_300', ['300 level gpa', '300l gpa', 'third year gpa', 'year 3 gpa', 'gpa 300']),
        (6, 'final_cgpa', ['final cgpa', 'overall cgpa', 'graduation cgpa', 'final cumulative gpa'])
),
wordings AS (
    SELECT field_no, field, unnest(aliases) AS wording, generate_subscripts(aliases, 1) AS choice
    FROM fields
),
headings AS (
    SELECT sheet_id, generate_subscripts(cells, 1) AS place,
        regexp_replace(lower(unnest(cells)), '[^a-z0-9]', '', 'g') AS heading
    FROM sheet_rows
    WHERE row_no = 1
),
fits (sheet_id, field_no, field, place, quality) AS (
    SELECT sheet_id, field_no, field, place, [1, choice, -place]
    FROM headings JOIN wordings ON heading = replace(wording, ' ', '')
    UNION ALL
    SELECT sheet_id, field_no, field, place, [2, place]
    FROM headings JOIN wordings
        ON list_bool_and([contains(heading, word) FOR word IN string_split(wording, ' ')])
    UNION ALL
    SELECT sheet_id, 6, 'final_cgpa', place, [3, place] FROM headings WHERE heading = 'cgpa'
),
claims AS (
    SELECT * FROM fits QUALIFY row_number() OVER (PARTITION BY sheet_id, field ORDER BY quality) = 1
),
kept AS (
    SELECT * FROM claims QUALIFY field_no = max(field_no) OVER (PARTITION BY sheet_id, place)
),
layouts AS (
    SELECT sheet_id,
        (min(place) FILTER (field = 'programme'))::INTEGER AS programme_col,
        (min(place) FILTER (field = 'entry_year'))::INTEGER AS entry_year_col,
        (min(place) FILTER (field = 'gpa_100'))::INTEGER AS gpa_100_col,
        (min(place) FILTER (field = 'gpa_200'))::INTEGER AS gpa_200_col,
        (min(place) FILTER (field = 'gpa_300'))::INTEGER AS gpa_300_col,
        (min(place) FILTER (field = 'final_cgpa'))::INTEGER AS final_cgpa_col
    FROM sheet_rows LEFT JOIN kept USING (sheet_id)
    WHERE row_no = 1
    GROUP BY sheet_id
),
parsed AS (
    SELECT sheet_id, row_no,
        if(programme_col IS NULL, sheet_name, cells[programme_col]) AS programme,
        [
            CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(cell) AS DOUBLE)
            END
            FOR cell IN [
                cells[entry_year_col], cells[gpa_100_col], cells[gpa_200_col], cells[gpa_300_col],
                cells[final_cgpa_col]
            ]
        ] AS numbers
    FROM sheet_rows JOIN layouts USING (sheet_id)
    WHERE row_no > 1
)
SELECT sheet_id, row_no, programme, numbers[1] AS entry_year, numbers[2] AS gpa_100,
    numbers[3] AS gpa_200, numbers[4] AS gpa_300, numbers[5] AS final_cgpa
FROM parsed
WHERE numbers[5] IS NOT NULL
