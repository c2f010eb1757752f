SELECT municipality, round(100 * sum(score) / count(score)) / 100 AS avg_score,
       row_number() OVER (ORDER BY sum(score) / count(score) DESC NULLS LAST, municipality)::INT AS row_rank
FROM matched_facts
WHERE municipality IS NOT NULL
GROUP BY municipality
QUALIFY row_rank <= 15
