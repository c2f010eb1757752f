WITH changed AS (
    SELECT record_id,
           CASE WHEN record_id IN (SELECT record_id FROM survey_facts) THEN 'updated' ELSE 'inserted' END
               AS origin,
           change_id, municipality_sk, tier_sk, area_sk,
           CASE COLUMNS('^i[0-9]+$') WHEN '0' THEN 0 WHEN '1' THEN 1 END
    FROM newest_changes c
    LEFT JOIN dim_municipality m ON m.municipality_code = upper(c.municipality_code)
    LEFT JOIN dim_area a ON a.area_code = upper(c.area_code)
    LEFT JOIN dim_tier t ON t.subtier = upper(c.subtier)
)
SELECT *, (i1 + i2 + i3 + i4 + i5 + i6 + i7 + i8 + i9 + i10 + i11 + i12 + i13 + i14 + i15)::DOUBLE AS score,
       (score >= 3)::INT AS is_poor
FROM changed
UNION
SELECT record_id, 'kept', NULL, municipality_sk, tier_sk, area_sk,
       i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15, score, is_poor
FROM survey_facts ANTI JOIN changed USING (record_id)
