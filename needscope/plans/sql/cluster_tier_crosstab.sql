WITH known AS (SELECT * FROM matched_facts WHERE stored_cluster IS NOT NULL AND tier IS NOT NULL),
cells AS (
    SELECT stored_cluster, unnest((SELECT list(DISTINCT tier) FROM known)) AS tier
    FROM (SELECT DISTINCT stored_cluster FROM known)
)
SELECT stored_cluster, tier, count(record_id) AS people
FROM cells LEFT JOIN known USING (stored_cluster, tier)
GROUP BY ALL
