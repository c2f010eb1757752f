SELECT tier, subtier, count(*) AS people,
       row_number() OVER (ORDER BY tier NULLS FIRST, subtier NULLS FIRST)::INT AS row_rank
FROM wide_facts
GROUP BY tier, subtier
