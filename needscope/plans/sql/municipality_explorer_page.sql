WITH places AS (
    SELECT municipality_sk, municipality, count(*) AS people, count(*) FILTER (is_poor = 1) AS poor,
           round(1000 * poor / people) / 10 AS rate
    FROM survey_facts JOIN dim_municipality USING (municipality_sk)
    GROUP BY municipality_sk, municipality
)
SELECT *, CASE WHEN rate > 80 THEN 'critical' WHEN rate > 50 THEN 'medium' ELSE 'low' END AS rate_level,
       row_number() OVER (ORDER BY rate DESC, municipality_sk)::INT AS row_rank,
       CASE WHEN count(*) OVER () > 15 THEN 2 ELSE 1 END AS page_no,
       ((count(*) OVER () + 14) // 15)::INT AS page_count, count(*) OVER ()::INT AS matches
FROM places
WHERE lower(municipality) LIKE '%san%' AND rate BETWEEN 50 AND 80
QUALIFY row_rank BETWEEN 15 * page_no - 14 AND 15 * page_no
