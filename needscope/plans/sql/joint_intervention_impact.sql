WITH answers AS (
    SELECT department_code, [i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15] AS f,
           list_sum(f) AS lacks, count(*) AS n
    FROM wide_facts
    WHERE list_count(f) = 15
    GROUP BY ALL
), packages AS (
    SELECT a, b, c FROM generate_series(1, 15) x(a), generate_series(1, 15) y(b), generate_series(1, 15) z(c)
    WHERE a < b AND b < c
), figures AS (
    SELECT IF(grouping(department_code) = 1, 'all', 'department') AS region_kind, department_code AS region_code,
           a, b, c, sum(n)::BIGINT AS people, sum(IF(lacks >= 3, n, 0))::BIGINT AS poor,
           sum(IF(lacks >= 3 AND lacks - f[a] - f[b] - f[c] < 3, n, 0))::BIGINT AS lifted,
           sum(IF(lacks - greatest(f[a], f[b], f[c]) >= 3 AND lacks - f[a] - f[b] - f[c] < 3, n, 0))::BIGINT
               AS joint_only
    FROM answers, packages
    GROUP BY a, b, c, ROLLUP (department_code)
)
SELECT region_kind, region_code, format('i{},i{},i{}', a, b, c) AS flag_set, people, poor, lifted, joint_only,
       round(10000 * (poor - lifted) / people) / 100 AS rate_after,
       row_number() OVER (PARTITION BY region_kind, region_code ORDER BY lifted DESC, a, b, c)::INT AS row_rank
FROM figures
