SELECT municipality, department, count(*) AS people,
       round(100 * sum(score) / count(score)) / 100 AS avg_score,
       round(10000 * sum(is_poor) / count(*)) / 100 AS rate,
       row_number() OVER (
           ORDER BY avg_score DESC NULLS LAST, municipality NULLS FIRST, department NULLS FIRST
       )::INT AS row_rank
FROM wide_facts
GROUP BY municipality, department
QUALIFY row_rank <= 10
