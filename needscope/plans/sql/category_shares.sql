WITH labelled AS (
    SELECT 'year' AS breakdown, NULL AS parent, survey_year::VARCHAR AS category FROM wide_facts
    UNION ALL SELECT 'sex', NULL, sex FROM wide_facts
    UNION ALL SELECT 'tier', NULL, tier FROM wide_facts
    UNION ALL SELECT 'area_in_tier', tier, area_type FROM wide_facts
)
SELECT breakdown, parent, category, count(*) AS people,
       round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY breakdown, parent)) / 100 AS share_pct
FROM labelled
GROUP BY breakdown, parent, category
