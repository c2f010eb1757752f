WITH answers AS (
    SELECT area, tier, [i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15] AS flags
    FROM wide_facts
), grouped AS (
    SELECT 'area' AS group_kind, area AS group_value, flags FROM answers
    UNION ALL
    SELECT 'tier', tier, flags FROM answers
)
SELECT group_kind, group_value, a.indicator_code AS indicator_a, b.indicator_code AS indicator_b,
       count(flags[a.flag_no] + flags[b.flag_no]) AS known_rows,
       round(nullif(corr(flags[a.flag_no], flags[b.flag_no]), 'NaN'::DOUBLE)::DECIMAL(14, 12), 3)::DOUBLE
           AS correlation
FROM flag_names a JOIN flag_names b ON a.flag_no < b.flag_no JOIN grouped ON group_value IS NOT NULL
GROUP BY ALL
