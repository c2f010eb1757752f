WITH findings(table_name, column_name, check_name, violations) AS (
    SELECT 'survey_facts', name, 'null', n
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM survey_facts) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_person', name, 'null', n
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM dim_person) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'survey_facts', name, 'range', n
    FROM (SELECT count(nullif(COLUMNS('^(i[0-9]+|is_poor)$') IN (0, 1), true)) FROM survey_facts)
         UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'survey_facts', 'score', 'range', count(*) FROM survey_facts WHERE score NOT BETWEEN 0 AND 15
    UNION ALL
    SELECT 'dim_person', 'age', 'range', count(*) FROM dim_person WHERE age NOT BETWEEN 0 AND 120
    UNION ALL
    SELECT 'dim_municipality', 'longitude', 'range', count(*) FROM dim_municipality WHERE abs(longitude) > 180
    UNION ALL
    SELECT 'dim_municipality', 'latitude', 'range', count(*) FROM dim_municipality WHERE abs(latitude) > 90
    UNION ALL
    SELECT 'survey_facts', 'record_id', 'duplicate', count(*) - count(DISTINCT record_id) FROM survey_facts
    UNION ALL
    SELECT 'dim_municipality', 'municipality_sk', 'duplicate', count(*) - count(DISTINCT municipality_sk)
    FROM dim_municipality
    UNION ALL
    SELECT 'survey_facts', 'municipality_sk', 'orphan', count(municipality_sk)
    FROM survey_facts ANTI JOIN dim_municipality USING (municipality_sk)
    UNION ALL
    SELECT 'dim_person', 'person_sk', 'duplicate', count(*) - count(DISTINCT person_sk)
    FROM dim_person
    UNION ALL
    SELECT 'survey_facts', 'person_sk', 'orphan', count(person_sk)
    FROM survey_facts ANTI JOIN dim_person USING (person_sk)
    UNION ALL
    SELECT 'dim_tier', 'tier_sk', 'duplicate', count(*) - count(DISTINCT tier_sk)
    FROM dim_tier
    UNION ALL
    SELECT 'survey_facts', 'tier_sk', 'orphan', count(tier_sk)
    FROM survey_facts ANTI JOIN dim_tier USING (tier_sk)
    UNION ALL
    SELECT 'dim_area', 'area_sk', 'duplicate', count(*) - count(DISTINCT area_sk)
    FROM dim_area
    UNION ALL
    SELECT 'survey_facts', 'area_sk', 'orphan', count(area_sk)
    FROM survey_facts ANTI JOIN dim_area USING (area_sk)
    UNION ALL
    SELECT 'dim_period', 'period_sk', 'duplicate', count(*) - count(DISTINCT period_sk)
    FROM dim_period
    UNION ALL
    SELECT 'survey_facts', 'period_sk', 'orphan', count(period_sk)
    FROM survey_facts ANTI JOIN dim_period USING (period_sk)
), sizes(table_name, table_rows) AS (
    SELECT 'survey_facts', count(*) FROM survey_facts
    UNION ALL SELECT 'dim_municipality', count(*) FROM dim_municipality
    UNION ALL SELECT 'dim_person', count(*) FROM dim_person
    UNION ALL SELECT 'dim_tier', count(*) FROM dim_tier
    UNION ALL SELECT 'dim_area', count(*) FROM dim_area
    UNION ALL SELECT 'dim_period', count(*) FROM dim_period
)
SELECT * FROM findings JOIN sizes USING (table_name)
