SELECT indicator_code,
       round(1000 * sum(flag) FILTER (tier_order = 1) / count(flag) FILTER (tier_order = 1)) / 10 AS pct_a,
       round(1000 * sum(flag) FILTER (tier_order = 2) / count(flag) FILTER (tier_order = 2)) / 10 AS pct_b,
       round(1000 * sum(flag) FILTER (tier_order = 3) / count(flag) FILTER (tier_order = 3)) / 10 AS pct_c,
       round(1000 * sum(flag) FILTER (tier_order = 4) / count(flag) FILTER (tier_order = 4)) / 10 AS pct_d
FROM flag_names
LEFT JOIN wide_flags USING (flag_no, indicator_code)
LEFT JOIN official_tiers USING (tier)
GROUP BY indicator_code
