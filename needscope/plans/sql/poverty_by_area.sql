SELECT area, count(*) AS people, sum(is_poor)::BIGINT AS poor,
       round(100 * sum(score) / count(score)) / 100 AS avg_score,
       round(10000 * sum(is_poor) / count(*)) / 100 AS rate,
       row_number() OVER (ORDER BY rate DESC NULLS LAST, area NULLS FIRST)::INT AS row_rank
FROM wide_facts
GROUP BY area
