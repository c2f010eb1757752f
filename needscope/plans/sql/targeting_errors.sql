SELECT municipality_sk,
       count(*) FILTER (is_poor = 1 AND tier_order <= 2) AS poor_covered,
       count(*) FILTER (is_poor = 1 AND tier_order > 2) AS poor_missed,
       count(*) FILTER (is_poor = 0 AND tier_order <= 2) AS other_covered,
       count(*) FILTER (is_poor = 0 AND tier_order > 2) AS other_left,
       round(10000 * poor_missed / nullif(poor_covered + poor_missed, 0)) / 100 AS exclusion_pct,
       round(10000 * other_covered / nullif(poor_covered + other_covered, 0)) / 100 AS inclusion_pct,
       round(10000 * (poor_covered + other_left) / count(*)) / 100 AS accuracy_pct
FROM wide_facts JOIN official_tiers USING (tier)
WHERE municipality_code IS NOT NULL AND is_poor IS NOT NULL
GROUP BY municipality_sk
