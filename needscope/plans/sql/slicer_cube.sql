SELECT concat_ws(',',
           CASE grouping(area) WHEN 0 THEN 'area' END,
           CASE grouping(tier) WHEN 0 THEN 'tier' END,
           CASE grouping(stored_cluster) WHEN 0 THEN 'stored_cluster' END,
           CASE grouping(municipality_code) WHEN 0 THEN 'municipality_code' END) AS sliced_by,
       area, tier, stored_cluster, municipality_code,
       count(*) AS people, count(*) FILTER (is_poor = 1) AS poor,
       round(10000 * poor / people) / 100 AS rate,
       round(100 * sum(score) / count(score)) / 100 AS avg_score
FROM wide_facts
GROUP BY CUBE (area, tier, stored_cluster, municipality_code)
HAVING count(*) > 0
