SELECT municipality, department, count(*) AS people, count(*) FILTER (is_poor = 1) AS poor,
       round(100 * sum(score) / count(score)) / 100 AS avg_score,
       round(10000 * poor / people) / 100 AS rate,
       row_number() OVER (ORDER BY avg_score DESC NULLS LAST, municipality, department)::INT AS row_rank
FROM matched_facts
WHERE municipality <> 'Pending code' AND department IS NOT NULL
GROUP BY municipality, department
QUALIFY row_rank <= 10
