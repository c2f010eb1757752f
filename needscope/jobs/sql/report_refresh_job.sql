WITH changed AS (
    SELECT department, municipality, area, tier, t.subtier,
           (SELECT meaning FROM code_book WHERE field_name = 'education' AND field_code = upper(c.education))
               AS education,
           (SELECT meaning FROM code_book WHERE field_name = 'activity' AND field_code = upper(c.activity))
               AS activity,
           (SELECT meaning FROM code_book WHERE field_name = 'pension' AND field_code = upper(c.pension))
               AS pension,
           CASE WHEN survey_year SIMILAR TO '[0-9]{4}' THEN survey_year::INT END AS survey_year,
           CASE WHEN list_count(answers) = 15 AND answers <@ ['0', '1'] THEN list_sum(answers::DOUBLE[]) END AS score,
           (score >= 3)::INT AS is_poor
    FROM (SELECT *, [i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15] AS answers FROM newest_changes) c
    LEFT JOIN dim_municipality m ON m.municipality_code = upper(c.municipality_code)
    LEFT JOIN dim_area a ON a.area_code = upper(c.area_code)
    LEFT JOIN dim_tier t ON t.subtier = upper(c.subtier)
), current_facts AS (
    SELECT * FROM changed
    UNION ALL
    SELECT department, municipality, area, tier, subtier, education, activity, pension, survey_year, score, is_poor
    FROM (SELECT DISTINCT * FROM wide_facts) ANTI JOIN newest_changes USING (record_id)
), lines(section_name, group_1, group_2, is_poor, score) AS (
    SELECT 'department', department, NULL, is_poor, score FROM current_facts
    UNION ALL SELECT 'tier', tier, subtier, is_poor, score FROM current_facts
    UNION ALL SELECT 'area', area, NULL, is_poor, score FROM current_facts
    UNION ALL SELECT 'education', education, NULL, is_poor, score FROM current_facts
    UNION ALL SELECT 'activity', activity, pension, is_poor, score FROM current_facts
    UNION ALL SELECT 'municipality', municipality, department, is_poor, score FROM current_facts
    UNION ALL SELECT 'year', survey_year::VARCHAR, NULL, is_poor, score FROM current_facts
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
