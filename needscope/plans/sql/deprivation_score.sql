SELECT DISTINCT record_id,
       i1 + i2 + i3 + i4 + i5 + i6 + i7 + i8 + i9 + i10 + i11 + i12 + i13 + i14 + i15 AS deprivations,
       (deprivations >= 3)::INT AS poor_by_count,
       (5 * (i1 + i2 + i3 + i4) + 10 * (i5 + i6 + i7 + i8 + i9 + i10) + 4 * (i11 + i12 + i13 + i14 + i15))
           / 100 AS weighted_score,
       (weighted_score >= 1 / 3)::INT AS poor_by_weight
FROM survey_facts
