SELECT subtier, tier, count(*) AS people,
       round(10000 * sum(i1) / people) / 100 AS low_attainment_pct,
       round(10000 * sum(i1 | i2 | i3 | i4) / people) / 100 AS education_pct,
       round(10000 * sum(i11 | i12) / people) / 100 AS services_pct,
       round(10000 * sum((i1 | i2 | i3 | i4) & (i11 | i12)) / people) / 100 AS both_pct
FROM survey_facts JOIN dim_tier USING (tier_sk)
WHERE i1 + i2 + i3 + i4 + i11 + i12 IS NOT NULL
GROUP BY subtier, tier
