SELECT record_id, age,
       CASE WHEN age < 0 THEN NULL WHEN age <= 5 THEN '0-5' WHEN age <= 12 THEN '6-12'
            WHEN age <= 17 THEN '13-17' WHEN age <= 28 THEN '18-28' WHEN age <= 59 THEN '29-59'
            WHEN age <= 120 THEN '60+' END AS age_band,
       CASE is_poor WHEN 1 THEN 'poor' WHEN 0 THEN 'not poor' END AS poverty_status
FROM wide_facts
