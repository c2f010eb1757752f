SELECT activity, count(*) AS people, count(*) FILTER (is_poor = 1) AS poor,
       round(10000 * sum(is_poor) / count(is_poor)) / 100 AS rate,
       row_number() OVER (ORDER BY activity)::INT AS row_rank
FROM matched_facts
WHERE activity IS NOT NULL
GROUP BY activity
