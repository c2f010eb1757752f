SELECT literacy, count(*) AS people, row_number() OVER (ORDER BY people DESC, literacy)::INT AS row_rank
FROM matched_facts
WHERE literacy IS NOT NULL
GROUP BY literacy
