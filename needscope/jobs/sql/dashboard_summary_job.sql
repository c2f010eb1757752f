WITH lines(section_name, group_1, group_2, is_poor, score) AS (
    SELECT 'department', department, NULL, is_poor, score FROM matched_facts
    UNION ALL SELECT 'tier', tier, subtier, is_poor, score FROM matched_facts
    UNION ALL SELECT 'area', area, NULL, is_poor, score FROM matched_facts
    UNION ALL SELECT 'education', education, NULL, is_poor, score FROM matched_facts
    UNION ALL SELECT 'activity', activity, NULL, is_poor, score FROM matched_facts
    UNION ALL SELECT 'year', survey_year::VARCHAR, NULL, is_poor, score FROM matched_facts
    UNION ALL SELECT 'municipality', municipality, department, is_poor, score FROM matched_facts
              WHERE municipality <> 'Pending code' AND department IS NOT NULL
)
SELECT section_name, group_1, group_2, count(*) AS people,
       CASE WHEN section_name NOT IN ('tier', 'education') THEN count(*) FILTER (is_poor = 1) END AS poor,
       CASE WHEN section_name NOT IN ('tier', 'activity')
            THEN round(100 * sum(score) / count(score)) / 100 END AS avg_score,
       CASE WHEN section_name IN ('education', 'activity') THEN round(10000 * sum(is_poor) / count(is_poor))
            ELSE round(10000 * poor / people) END / 100 AS rate
FROM lines
WHERE group_1 IS NOT NULL
GROUP BY section_name, group_1, group_2
QUALIFY section_name <> 'municipality' OR
        row_number() OVER (PARTITION BY section_name ORDER BY avg_score DESC NULLS LAST, group_1, group_2) <= 10
