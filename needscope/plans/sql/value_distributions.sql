WITH binned AS (
    SELECT is_poor, sex, literacy, education, pension, activity, tier, area,
           (floor(age / 10) * 10)::BIGINT::VARCHAR AS age, floor(score)::BIGINT::VARCHAR AS score
    FROM wide_facts
)
SELECT variable_name, bucket, is_poor, count(*) AS people,
       count(*) / sum(count(*)) OVER (PARTITION BY variable_name, is_poor) AS share
FROM binned UNPIVOT INCLUDE NULLS (
    bucket FOR variable_name IN (sex, literacy, education, pension, activity, tier, area, age, score))
GROUP BY variable_name, bucket, is_poor
