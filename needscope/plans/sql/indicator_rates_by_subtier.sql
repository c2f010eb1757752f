SELECT subtier, indicator_code, tier, count(*) FILTER (flag = 1) AS affected,
       round(1000 * sum(flag) / count(flag)) / 10 AS pct,
       round(1000 * sum(sum(flag)) OVER in_tier / sum(count(flag)) OVER in_tier) / 10 AS tier_pct,
       round(10 * (pct - tier_pct)) / 10 AS excess
FROM wide_flags
WHERE subtier IS NOT NULL
GROUP BY subtier, tier, indicator_code
WINDOW in_tier AS (PARTITION BY tier, indicator_code)
