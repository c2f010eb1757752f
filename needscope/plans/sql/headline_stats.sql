WITH commonest AS (
    SELECT indicator_code, indicator_label
    FROM flag_names
    LEFT JOIN matched_flags USING (flag_no, indicator_code)
    LEFT JOIN indicator_catalog USING (indicator_code)
    GROUP BY flag_no, indicator_code, indicator_label
    ORDER BY count(*) FILTER (flag = 1) DESC, flag_no
    LIMIT 1
)
SELECT count(*) AS people, count(*) FILTER (is_poor = 1) AS poor, count(*) FILTER (is_poor = 0) AS not_poor,
       round(1000 * sum(is_poor) / count(is_poor)) / 10 AS poor_pct,
       round(100 * sum(score) / count(score)) / 100 AS avg_score,
       count(DISTINCT municipality) AS municipalities, count(DISTINCT stored_cluster) AS clusters,
       (SELECT indicator_code FROM commonest) AS top_indicator,
       (SELECT indicator_label FROM commonest) AS top_label
FROM matched_facts
