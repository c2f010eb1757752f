SELECT indicator_code, indicator_label, indicator_domain, count(*) FILTER (flag = 1) AS affected,
       round(1000 * sum(flag) / count(flag)) / 10 AS pct,
       round(1000 * sum(flag) FILTER (area_type = 'Urban') / count(flag) FILTER (area_type = 'Urban')) / 10
           AS urban_pct,
       round(1000 * sum(flag) FILTER (area_type = 'Rural') / count(flag) FILTER (area_type = 'Rural')) / 10
           AS rural_pct,
       CASE WHEN pct > 50 THEN 'critical' WHEN pct > 20 THEN 'high'
            WHEN pct > 10 THEN 'medium' WHEN pct <= 10 THEN 'low' END AS severity,
       row_number() OVER (ORDER BY pct DESC NULLS LAST, flag_no)::INT AS row_rank
FROM flag_names
LEFT JOIN wide_flags USING (flag_no, indicator_code)
LEFT JOIN indicator_catalog USING (indicator_code)
GROUP BY flag_no, indicator_code, indicator_label, indicator_domain
