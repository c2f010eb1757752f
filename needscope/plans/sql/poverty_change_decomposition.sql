WITH groups AS (
    SELECT survey_year, area, 100 * avg(is_poor) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY survey_year) AS share
    FROM wide_facts
    WHERE survey_year IS NOT NULL AND is_poor IS NOT NULL
    GROUP BY survey_year, area
), years AS (
    SELECT coalesce(this.survey_year, earlier.survey_year + 1) AS survey_year,
           sum(this.share * this.rate) AS rate_now, rate_now - sum(earlier.share * earlier.rate) AS moved,
           coalesce(sum((this.share + earlier.share) / 2 * (this.rate - earlier.rate)), 0) AS inside
    FROM groups this
    FULL JOIN groups earlier
           ON this.survey_year = earlier.survey_year + 1 AND this.area IS NOT DISTINCT FROM earlier.area
    GROUP BY 1
)
SELECT survey_year, round(rate_now::DECIMAL(18, 10), 2)::DOUBLE AS rate,
       round(moved::DECIMAL(18, 10), 2)::DOUBLE AS rate_change,
       round(inside::DECIMAL(18, 10), 2)::DOUBLE AS within_groups,
       round((moved - inside)::DECIMAL(18, 10), 2)::DOUBLE AS through_mix
FROM years
WHERE moved IS NOT NULL
