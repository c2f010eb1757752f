WITH boxes AS (
    SELECT tier, min(score) AS lowest, max(score) AS highest, avg(score) AS mean_score,
           quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
           quantile_cont(score, 0.75) AS q3
    FROM matched_facts JOIN official_tiers USING (tier)
    WHERE score IS NOT NULL
    GROUP BY tier
)
SELECT tier, greatest(lowest, q1 - 1.5 * (q3 - q1)) AS whisker_low, q1, median, q3,
       least(highest, q3 + 1.5 * (q3 - q1)) AS whisker_high, mean_score
FROM boxes
