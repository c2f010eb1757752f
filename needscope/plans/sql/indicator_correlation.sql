WITH answers AS (SELECT [i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15] AS flags FROM matched_facts)
SELECT a.indicator_code AS indicator_a, b.indicator_code AS indicator_b,
       round(nullif(corr(flags[a.flag_no], flags[b.flag_no]), 'NaN'::DOUBLE)::DECIMAL(14, 12), 3)::DOUBLE
           AS correlation
FROM flag_names a JOIN flag_names b ON true LEFT JOIN answers ON true
GROUP BY ALL
