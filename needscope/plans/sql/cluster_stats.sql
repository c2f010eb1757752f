SELECT stored_cluster, count(*) AS people,
       round(100 * sum(score) / count(score)) / 100 AS avg_score,
       round(1000 * sum(is_poor) / count(is_poor)) / 10 AS poor_pct
FROM matched_facts
WHERE stored_cluster IS NOT NULL
GROUP BY stored_cluster
