SELECT activity, pension, count(*) AS people,
       row_number() OVER (ORDER BY activity NULLS FIRST, pension NULLS FIRST)::INT AS row_rank
FROM wide_facts
GROUP BY activity, pension
