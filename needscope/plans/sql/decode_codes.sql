WITH decoded AS (
    SELECT change_id, municipality, area, tier,
           (SELECT meaning FROM code_book WHERE field_name = 'sex' AND field_code = upper(c.sex))
               AS sex,
           (SELECT meaning FROM code_book WHERE field_name = 'literacy' AND field_code = upper(c.literacy))
               AS literacy,
           (SELECT meaning FROM code_book WHERE field_name = 'education' AND field_code = upper(c.education))
               AS education,
           (SELECT meaning FROM code_book WHERE field_name = 'pension' AND field_code = upper(c.pension))
               AS pension,
           (SELECT meaning FROM code_book WHERE field_name = 'activity' AND field_code = upper(c.activity))
               AS activity
    FROM trimmed_changes c
    LEFT JOIN dim_municipality m ON m.municipality_code = upper(c.municipality_code)
    LEFT JOIN dim_area a ON a.area_code = upper(c.area_code)
    LEFT JOIN dim_tier t ON t.subtier = upper(c.subtier)
)
SELECT *, concat_ws(',',
           CASE WHEN municipality IS NULL THEN 'municipality' END,
           CASE WHEN area IS NULL THEN 'area' END,
           CASE WHEN tier IS NULL THEN 'tier' END,
           CASE WHEN sex IS NULL THEN 'sex' END,
           CASE WHEN literacy IS NULL THEN 'literacy' END,
           CASE WHEN education IS NULL THEN 'education' END,
           CASE WHEN pension IS NULL THEN 'pension' END,
           CASE WHEN activity IS NULL THEN 'activity' END) AS undecoded
FROM decoded
