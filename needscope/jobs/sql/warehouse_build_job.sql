WITH decoded AS (
    SELECT record_id, department, municipality, area, tier, t.subtier,
           CASE WHEN survey_year SIMILAR TO '[0-9]{4}' THEN survey_year::INT END AS survey_year,
           CASE WHEN age SIMILAR TO '[0-9]{1,3}' AND TRY_CAST(age AS INT) <= 120 THEN age::INT END AS age,
           (SELECT meaning FROM code_book WHERE field_name = 'sex' AND field_code = upper(c.sex))
               AS sex,
           (SELECT meaning FROM code_book WHERE field_name = 'literacy' AND field_code = upper(c.literacy))
               AS literacy,
           (SELECT meaning FROM code_book WHERE field_name = 'education' AND field_code = upper(c.education))
               AS education,
           (SELECT meaning FROM code_book WHERE field_name = 'pension' AND field_code = upper(c.pension))
               AS pension,
           (SELECT meaning FROM code_book WHERE field_name = 'activity' AND field_code = upper(c.activity))
               AS activity,
           CASE COLUMNS('^i[0-9]+$') WHEN '0' THEN 0 WHEN '1' THEN 1 END
    FROM newest_changes c
    LEFT JOIN dim_municipality m ON m.municipality_code = upper(c.municipality_code)
    LEFT JOIN dim_area a ON a.area_code = upper(c.area_code)
    LEFT JOIN dim_tier t ON t.subtier = upper(c.subtier)
)
SELECT record_id, department, municipality, area, tier, subtier, survey_year, sex, age,
       CASE WHEN age < 0 THEN NULL WHEN age <= 5 THEN '0-5' WHEN age <= 12 THEN '6-12'
            WHEN age <= 17 THEN '13-17' WHEN age <= 28 THEN '18-28' WHEN age <= 59 THEN '29-59'
            WHEN age <= 120 THEN '60+' END AS age_band,
       literacy, education, pension, activity,
       i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15,
       i1 + i2 + i3 + i4 + i5 + i6 + i7 + i8 + i9 + i10 + i11 + i12 + i13 + i14 + i15 AS score,
       CASE WHEN score >= 3 THEN 'poor' WHEN score < 3 THEN 'not poor' END AS poverty_status
FROM decoded
