WITH graded AS (
    SELECT indicator_code, indicator_domain, round(1000 * sum(flag) / count(flag)) / 10 AS pct,
           CASE WHEN pct > 50 THEN 'critical' WHEN pct > 20 THEN 'high'
                WHEN pct > 10 THEN 'medium' WHEN pct <= 10 THEN 'low' END AS severity
    FROM flag_names
    LEFT JOIN wide_flags USING (flag_no, indicator_code)
    LEFT JOIN indicator_catalog USING (indicator_code)
    GROUP BY indicator_code, indicator_domain
)
SELECT severity_filter, domain_filter, indicator_code, pct, severity,
       count(*) OVER (PARTITION BY severity_filter, domain_filter)::INT AS matches
FROM graded
JOIN (SELECT severity AS severity_filter FROM graded UNION SELECT NULL)
  ON severity_filter IS NULL OR severity_filter = severity
JOIN (SELECT indicator_domain AS domain_filter FROM graded UNION SELECT NULL)
  ON domain_filter IS NULL OR domain_filter = indicator_domain
