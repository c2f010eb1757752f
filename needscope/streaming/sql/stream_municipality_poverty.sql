SELECT municipality_code, survey_year, count(*) AS people, count(*) FILTER (is_poor = 1) AS poor,
       round(10000 * poor / people) / 100 AS rate,
       round(100 * sum(score) / count(score)) / 100 AS avg_score
FROM (SELECT DISTINCT record_id, municipality_code, survey_year, is_poor, score FROM wide_facts)
GROUP BY municipality_code, survey_year
