SELECT record_id, department, municipality, longitude, latitude,
       sex, age, literacy, education, pension, activity, tier, subtier, area, area_type, survey_year,
       i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15, score, is_poor, stored_cluster
FROM matched_facts
