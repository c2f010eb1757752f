WITH banded AS (
    SELECT 'education' AS pyramid, sex, education AS band FROM wide_facts
    UNION ALL
    SELECT 'age', sex,
           CASE WHEN age < 0 THEN NULL WHEN age <= 5 THEN '0-5' WHEN age <= 12 THEN '6-12'
                WHEN age <= 17 THEN '13-17' WHEN age <= 28 THEN '18-28' WHEN age <= 59 THEN '29-59'
                WHEN age <= 120 THEN '60+' END
    FROM wide_facts
)
SELECT pyramid, band, count(*) FILTER (sex = 'Female') AS female, count(*) FILTER (sex = 'Male') AS male,
       count(*) - female - male AS other_or_unknown
FROM banded
GROUP BY pyramid, band
