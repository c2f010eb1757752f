SELECT education, count(*) AS people,
       round(100 * sum(score) / count(score)) / 100 AS avg_score,
       round(10000 * sum(is_poor) / count(*)) / 100 AS rate,
       row_number() OVER (ORDER BY rate DESC NULLS LAST, education NULLS FIRST)::INT AS row_rank
FROM wide_facts
GROUP BY education
