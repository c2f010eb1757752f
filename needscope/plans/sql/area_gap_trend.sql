WITH labelled AS (
    SELECT coalesce(survey_year::VARCHAR, 'unknown') AS year_label, area_type, is_poor FROM wide_facts
    UNION ALL
    SELECT year_label, area_type, is_poor FROM (SELECT 'all' AS year_label) LEFT JOIN wide_facts ON true
), counted AS (
    SELECT year_label,
           count(*) FILTER (area_type = 'Urban') AS urban_people,
           count(*) FILTER (area_type = 'Rural') AS rural_people,
           count(*) FILTER (area_type = 'Urban' AND is_poor = 1) AS urban_poor,
           count(*) FILTER (area_type = 'Rural' AND is_poor = 1) AS rural_poor
    FROM labelled
    GROUP BY year_label
)
SELECT year_label, urban_people, rural_people,
       round(10000 * urban_poor / nullif(urban_people, 0)) / 100 AS urban_rate,
       round(10000 * rural_poor / nullif(rural_people, 0)) / 100 AS rural_rate,
       round(10000::HUGEINT * (rural_poor * urban_people - urban_poor * rural_people)
             / nullif(urban_people * rural_people, 0)) / 100 + 0 AS gap
FROM counted
