WITH counted AS (
    SELECT *, i1 + i2 + i3 + i4 + i5 + i6 + i7 + i8 + i9 + i10 + i11 + i12 + i13 + i14 + i15 AS lacks
    FROM wide_flags
    WHERE lacks IS NOT NULL
)
SELECT department_code, indicator_code, sum(flag)::BIGINT AS affected,
       count(*) FILTER (lacks >= 3) - count(*) FILTER (lacks - flag >= 3) AS lifted,
       round(10000 * lifted / nullif(affected, 0)) / 100 AS lifted_pct,
       row_number() OVER (PARTITION BY department_code ORDER BY lifted DESC, flag_no)::INT AS row_rank
FROM counted
GROUP BY department_code, flag_no, indicator_code
