WITH places AS (
    SELECT municipality_sk, municipality, count(*) AS people, count(*) FILTER (is_poor = 1) AS poor,
           round(1000 * poor / people) / 10 AS rate
    FROM survey_facts JOIN dim_municipality USING (municipality_sk)
    GROUP BY municipality_sk, municipality
)
SELECT *, CASE WHEN rate > 80 THEN 'high' WHEN rate >= 50 THEN 'medium' ELSE 'low' END AS rate_band,
       row_number() OVER (ORDER BY rate DESC, municipality_sk)::INT AS by_rate_down,
       row_number() OVER (ORDER BY rate, municipality_sk)::INT AS by_rate_up,
       row_number() OVER (ORDER BY people DESC, municipality_sk)::INT AS by_people_down,
       row_number() OVER (ORDER BY municipality COLLATE es NULLS LAST, municipality_sk)::INT AS by_name
FROM places
