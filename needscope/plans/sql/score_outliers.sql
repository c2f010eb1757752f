WITH boxes AS (
    SELECT tier, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM matched_facts JOIN official_tiers USING (tier)
    GROUP BY tier
)
SELECT record_id, tier, score, 'low' AS side, low AS fence
FROM matched_facts JOIN boxes USING (tier) WHERE score < low
UNION ALL
SELECT record_id, tier, score, 'high', high
FROM matched_facts JOIN boxes USING (tier) WHERE score > high
