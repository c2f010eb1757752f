WITH known AS (SELECT * FROM wide_facts WHERE stored_cluster IS NOT NULL AND tier IS NOT NULL),
cells AS (
    SELECT stored_cluster, tier, count(record_id) AS observed,
           sum(count(record_id)) OVER (PARTITION BY stored_cluster)
               * sum(count(record_id)) OVER (PARTITION BY tier) / sum(count(record_id)) OVER () AS expected
    FROM (SELECT stored_cluster, unnest((SELECT list(DISTINCT tier) FROM known)) AS tier
          FROM (SELECT DISTINCT stored_cluster FROM known))
    LEFT JOIN known USING (stored_cluster, tier)
    GROUP BY stored_cluster, tier
)
SELECT stored_cluster, sum(observed)::BIGINT AS people,
       first(tier ORDER BY observed DESC, tier) AS majority_tier,
       max(observed) / sum(observed) AS cluster_purity,
       sum(max(observed)) OVER () / sum(sum(observed)) OVER () AS overall_purity,
       (SELECT sqrt(sum((observed - expected) ^ 2 / expected) / sum(observed)
                    / nullif(least(count(DISTINCT stored_cluster), count(DISTINCT tier)) - 1, 0))
        FROM cells) AS cramers_v
FROM cells
GROUP BY stored_cluster
