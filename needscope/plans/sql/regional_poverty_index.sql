WITH counted AS (
    SELECT *, i1 + i2 + i3 + i4 + i5 + i6 + i7 + i8 + i9 + i10 + i11 + i12 + i13 + i14 + i15 AS lacks
    FROM wide_facts
    WHERE lacks IS NOT NULL
), regions AS (
    SELECT 'municipality' AS region_kind, municipality_code AS region_code, * FROM counted
    UNION ALL SELECT 'department', department_code, * FROM counted
    UNION ALL SELECT * FROM (SELECT 'all', NULL) LEFT JOIN counted ON true
)
SELECT region_kind, region_code, count(lacks) AS people,
       avg((lacks >= 3)::INT) AS headcount,
       avg(lacks) FILTER (lacks >= 3) / 15 AS intensity,
       coalesce(headcount * intensity, 0) AS poverty_index,
       sum(i1 + i2 + i3 + i4) FILTER (lacks >= 3) / sum(lacks) FILTER (lacks >= 3) AS education_share,
       sum(i5 + i6) FILTER (lacks >= 3) / sum(lacks) FILTER (lacks >= 3) AS childhood_share,
       sum(i7 + i8) FILTER (lacks >= 3) / sum(lacks) FILTER (lacks >= 3) AS work_share,
       sum(i9 + i10) FILTER (lacks >= 3) / sum(lacks) FILTER (lacks >= 3) AS health_share,
       sum(i11 + i12 + i13 + i14 + i15) FILTER (lacks >= 3) / sum(lacks) FILTER (lacks >= 3) AS housing_share
FROM regions
GROUP BY region_kind, region_code
