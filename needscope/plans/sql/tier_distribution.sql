SELECT tier, tier_order, nullif(count(record_id), 0) AS people
FROM official_tiers LEFT JOIN matched_facts USING (tier)
GROUP BY ALL
