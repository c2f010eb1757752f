SELECT indicator_code, indicator_label, count(*) FILTER (flag = 1) AS affected,
       row_number() OVER (ORDER BY affected DESC, flag_no)::INT AS row_rank
FROM flag_names
LEFT JOIN matched_flags USING (flag_no, indicator_code)
LEFT JOIN indicator_catalog USING (indicator_code)
GROUP BY flag_no, indicator_code, indicator_label
