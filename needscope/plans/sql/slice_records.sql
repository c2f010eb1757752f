SELECT record_id, municipality, area, subtier, sex, age, score, is_poor
FROM matched_facts
WHERE area_type = 'Rural' AND tier = 'A – Acute' AND stored_cluster = 3 AND score IS NOT NULL
