SELECT x.record_id AS record_id_x, y.record_id AS record_id_y, x.school,
    x.absences AS absences_x, y.absences AS absences_y, x.g3 AS g3_x, y.g3 AS g3_y
FROM course_records AS x JOIN course_records AS y
    ON x.school IS NOT DISTINCT FROM y.school
    AND x.sex IS NOT DISTINCT FROM y.sex
    AND x.age IS NOT DISTINCT FROM y.age
    AND x.address IS NOT DISTINCT FROM y.address
    AND x.famsize IS NOT DISTINCT FROM y.famsize
    AND x.pstatus IS NOT DISTINCT FROM y.pstatus
    AND x.medu IS NOT DISTINCT FROM y.medu
    AND x.fedu IS NOT DISTINCT FROM y.fedu
    AND x.mjob IS NOT DISTINCT FROM y.mjob
    AND x.fjob IS NOT DISTINCT FROM y.fjob
    AND x.reason IS NOT DISTINCT FROM y.reason
    AND x.nursery IS NOT DISTINCT FROM y.nursery
    AND x.internet IS NOT DISTINCT FROM y.internet
WHERE x.subject = 'math' AND y.subject = 'portuguese'
