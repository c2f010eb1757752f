SELECT record_id, indicator_code, indicator_label, flag AS deprived,
       municipality_sk, person_sk, tier_sk, area_sk, period_sk, survey_year
FROM wide_flags LEFT JOIN indicator_catalog USING (indicator_code)
WHERE flag IS NOT NULL
