WITH commonest AS (
    SELECT indicator_code, indicator_label
    FROM flag_names
    LEFT JOIN matched_flags USING (flag_no, indicator_code)
    LEFT JOIN indicator_catalog USING (indicator_code)
    GROUP BY flag_no, indicator_code, indicator_label
    ORDER BY count(*) FILTER (flag = 1) DESC, flag_no
    LIMIT 1
), cards AS (
    SELECT format('{:,}', count(*)) AS people,
           format('{:,}', count(*) FILTER (is_poor = 1)) AS poor,
           format('{:,}', count(*) FILTER (is_poor = 0)) AS not_poor,
           format('{:.1f}%', round(1000 * sum(is_poor) / count(is_poor)) / 10) AS poor_pct,
           format('{:.2f}', round(100 * sum(score) / count(score)) / 100) AS avg_score,
           format('{:,}', count(DISTINCT municipality)) AS municipalities,
           format('{:,}', count(DISTINCT stored_cluster)) AS clusters,
           (SELECT coalesce(indicator_label, indicator_code) FROM commonest) AS top_deprivation
    FROM matched_facts
)
SELECT card, display FROM cards UNPIVOT INCLUDE NULLS (display FOR card IN (COLUMNS(*)))
