WITH commonest AS (
    SELECT tier, indicator_code AS top_indicator, round(1000 * sum(flag) / count(flag)) / 10 AS top_pct
    FROM wide_flags
    GROUP BY tier, flag_no, indicator_code
    QUALIFY row_number() OVER (PARTITION BY tier ORDER BY coalesce(sum(flag), 0) DESC, flag_no) = 1
), tiers AS (
    SELECT tier, trim(string_split(tier, '–')[1], ' ') AS tier_code,
           coalesce(nullif(trim(string_split(tier, '–')[2], ' '), ''), tier) AS tier_name,
           count(*) AS people, round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS share_pct,
           count(*) FILTER (area_type = 'Urban') AS urban, count(*) FILTER (area_type = 'Rural') AS rural,
           round(100 * sum(score) / count(score)) / 100 AS avg_score,
           round(1000 * count(*) FILTER (is_poor = 1) / count(*)) / 10 AS rate
    FROM wide_facts
    WHERE tier IS NOT NULL
    GROUP BY tier
)
SELECT * FROM tiers JOIN commonest USING (tier)
