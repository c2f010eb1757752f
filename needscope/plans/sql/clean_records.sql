WITH answered AS (
    SELECT change_id, record_id,
           CASE WHEN upper(COLUMNS(* EXCLUDE (change_id, record_id, updated_at))) NOT IN ('', 'NA', 'N/A', 'NULL')
                THEN COLUMNS(* EXCLUDE (change_id, record_id, updated_at)) END
    FROM trimmed_changes
), typed AS (
    SELECT change_id, record_id, upper(COLUMNS(['municipality_code', 'area_code', 'subtier'])),
           CASE WHEN survey_year SIMILAR TO '[0-9]{4}' THEN survey_year::INT END AS survey_year,
           upper(sex) AS sex,
           CASE WHEN age SIMILAR TO '[0-9]{1,3}' AND TRY_CAST(age AS INT) <= 120 THEN age::INT END AS age,
           upper(COLUMNS(['literacy', 'education', 'pension', 'activity'])),
           CASE COLUMNS('^i[0-9]+$') WHEN '0' THEN 0 WHEN '1' THEN 1 END, remarks,
           list_count([*COLUMNS('^(survey_year|age|i[0-9]+)$')]) AS answers
    FROM answered
)
SELECT * EXCLUDE (answers),
       (answers - list_count([*COLUMNS('^(survey_year|age|i[0-9]+)$')]))::INT AS invalid_fields
FROM typed
