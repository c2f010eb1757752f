SELECT stored_cluster, indicator_code, 'Cluster ' || stored_cluster AS cluster_name, indicator_label,
       round(1000 * sum(flag) / count(flag)) / 1000 AS flag_mean
FROM matched_flags LEFT JOIN indicator_catalog USING (indicator_code)
WHERE stored_cluster IS NOT NULL
GROUP BY ALL
