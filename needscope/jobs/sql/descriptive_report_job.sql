WITH lines(section_name, group_1, group_2, is_poor, score) AS (
    SELECT 'department', department, NULL, is_poor, score FROM wide_facts
    UNION ALL SELECT 'tier', tier, subtier, is_poor, score FROM wide_facts
    UNION ALL SELECT 'area', area, NULL, is_poor, score FROM wide_facts
    UNION ALL SELECT 'education', education, NULL, is_poor, score FROM wide_facts
    UNION ALL SELECT 'activity', activity, pension, is_poor, score FROM wide_facts
    UNION ALL SELECT 'municipality', municipality, department, is_poor, score FROM wide_facts
    UNION ALL SELECT 'year', survey_year::VARCHAR, NULL, is_poor, score FROM wide_facts
), figures AS (
    SELECT section_name, group_1, group_2, count(*) AS people,
           CASE WHEN section_name IN ('department', 'area', 'year') THEN sum(is_poor)::BIGINT END AS poor,
           CASE WHEN section_name NOT IN ('tier', 'activity')
                THEN round(100 * sum(score) / count(score)) / 100 END AS avg_score,
           CASE WHEN section_name NOT IN ('tier', 'activity')
                THEN round(10000 * sum(is_poor) / count(*)) / 100 END AS rate
    FROM lines
    GROUP BY section_name, group_1, group_2
)
SELECT section_name,
       row_number() OVER (
           PARTITION BY section_name
           ORDER BY CASE section_name WHEN 'municipality' THEN avg_score WHEN 'year' THEN 0 ELSE rate END
                    DESC NULLS LAST, group_1 NULLS FIRST, group_2 NULLS FIRST)::INT AS row_rank,
       * EXCLUDE (section_name)
FROM figures
QUALIFY section_name <> 'municipality' OR row_rank <= 10
