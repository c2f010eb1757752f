WITH yearly AS (
    SELECT municipality_sk, survey_year, count(*) AS people,
           round(10000 * count(*) FILTER (is_poor = 1) / count(*)) AS hundredths
    FROM wide_facts
    WHERE survey_year IS NOT NULL AND municipality_code IS NOT NULL
    GROUP BY ALL
)
SELECT this.municipality_sk, this.survey_year, this.people, this.hundredths / 100 AS rate,
       rank() OVER (PARTITION BY this.survey_year ORDER BY this.hundredths DESC)::INT AS year_rank,
       this.people - earlier.people AS people_change,
       (this.hundredths - earlier.hundredths) / 100 AS rate_change
FROM yearly this
LEFT JOIN yearly earlier
       ON earlier.municipality_sk = this.municipality_sk AND earlier.survey_year = this.survey_year - 1
