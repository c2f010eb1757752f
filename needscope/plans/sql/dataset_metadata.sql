SELECT count(*) AS records, count(DISTINCT municipality) AS municipalities,
       (SELECT count(DISTINCT column_name)::INT
        FROM information_schema.columns
        WHERE table_name IN ('survey_facts', 'dim_municipality', 'dim_person', 'dim_tier', 'dim_area')
       ) AS variables,
       (SELECT count(*)::INT FROM flag_names) AS indicators
FROM matched_facts
