WITH answers AS (SELECT [i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15] AS flags FROM survey_facts),
pairs AS (
    SELECT a.indicator_code AS indicator_a, b.indicator_code AS indicator_b,
           flags[a.flag_no] AS x, flags[b.flag_no] AS y
    FROM flag_names a JOIN flag_names b ON a.flag_no < b.flag_no LEFT JOIN answers ON true
)
SELECT indicator_a, indicator_b, count(x + y) AS known_rows,
       count(y) FILTER (x = 1) AS with_a, count(x) FILTER (y = 1) AS with_b,
       count(*) FILTER (x = 1 AND y = 1) AS with_both,
       with_both / nullif(known_rows, 0) AS support,
       with_both * known_rows / nullif(with_a * with_b, 0) AS lift
FROM pairs
GROUP BY indicator_a, indicator_b
