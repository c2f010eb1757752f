SELECT area,
       count(*) FILTER (tier = 'A – Acute') AS tier_a, count(*) FILTER (tier = 'B – Strained') AS tier_b,
       count(*) FILTER (tier = 'C – Exposed') AS tier_c, count(*) FILTER (tier = 'D – Secure') AS tier_d
FROM matched_facts
WHERE area IS NOT NULL AND tier IS NOT NULL
GROUP BY area
