WITH persons AS (
    SELECT min(survey_year) AS first_year, max(survey_year) AS last_year,
           first(is_poor ORDER BY survey_year, survey_month NULLS FIRST, record_id) = 1 AS was_poor,
           last(is_poor ORDER BY survey_year, survey_month NULLS FIRST, record_id) = 1 AS ends_poor
    FROM wide_facts
    WHERE person_sk IS NOT NULL AND survey_year IS NOT NULL AND is_poor IS NOT NULL
    GROUP BY person_sk
)
SELECT first_year, last_year,
       count(*) FILTER (was_poor AND ends_poor) AS stayed_poor,
       count(*) FILTER (was_poor AND NOT ends_poor) AS left_poverty,
       count(*) FILTER (NOT was_poor AND ends_poor) AS became_poor,
       count(*) FILTER (NOT was_poor AND NOT ends_poor) AS stayed_out,
       round(10000 * left_poverty / nullif(left_poverty + stayed_poor, 0)) / 100 AS exit_pct,
       round(10000 * became_poor / nullif(became_poor + stayed_out, 0)) / 100 AS entry_pct
FROM persons
WHERE first_year < last_year
GROUP BY first_year, last_year
