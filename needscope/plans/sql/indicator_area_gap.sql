WITH tenths AS (
    SELECT indicator_code,
           round(1000 * sum(flag) FILTER (area_type = 'Urban') / count(flag) FILTER (area_type = 'Urban'))
               AS urban,
           round(1000 * sum(flag) FILTER (area_type = 'Rural') / count(flag) FILTER (area_type = 'Rural'))
               AS rural,
           abs(rural - urban) AS width
    FROM flag_names LEFT JOIN wide_flags USING (flag_no, indicator_code)
    GROUP BY indicator_code
)
SELECT indicator_code, urban / 10 AS urban_pct, rural / 10 AS rural_pct, (rural - urban) / 10 AS gap,
       CASE WHEN rural > urban THEN 'rural' WHEN rural < urban THEN 'urban' WHEN width = 0 THEN 'none' END
           AS direction,
       CASE WHEN width > 200 THEN 'wide' WHEN width > 100 THEN 'medium' WHEN width >= 0 THEN 'narrow' END
           AS gap_band,
       round(1000 * width / nullif(max(width) OVER (), 0)) / 10 AS relative_pct
FROM tenths
