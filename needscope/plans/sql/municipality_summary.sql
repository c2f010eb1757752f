WITH areas AS (
    SELECT municipality_sk, area_type AS main_area FROM wide_facts WHERE area_type IS NOT NULL
    GROUP BY municipality_sk, area_type
    QUALIFY row_number() OVER (PARTITION BY municipality_sk ORDER BY count(*) DESC, area_type) = 1
), tiers AS (
    SELECT municipality_sk, tier AS majority_tier FROM wide_facts WHERE tier IS NOT NULL
    GROUP BY municipality_sk, tier
    QUALIFY row_number() OVER (PARTITION BY municipality_sk ORDER BY count(*) DESC, tier) = 1
), places AS (
    SELECT municipality_sk, municipality, department, count(*) AS people,
           count(*) FILTER (is_poor = 1) AS poor, round(1000 * poor / people) / 10 AS rate,
           round(100 * sum(score) / count(score)) / 100 AS avg_score
    FROM survey_facts JOIN dim_municipality USING (municipality_sk)
    GROUP BY municipality_sk, municipality, department
)
SELECT * FROM places LEFT JOIN areas USING (municipality_sk) LEFT JOIN tiers USING (municipality_sk)
