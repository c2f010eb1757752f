SELECT activity, count(*) FILTER (is_poor = 1) AS poor, count(*) FILTER (is_poor = 0) AS not_poor,
       row_number() OVER (ORDER BY poor DESC, activity)::INT AS row_rank
FROM matched_facts
WHERE activity IS NOT NULL AND is_poor IS NOT NULL
GROUP BY activity
QUALIFY row_rank <= 8
