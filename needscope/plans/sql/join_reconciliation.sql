WITH checked AS (
    SELECT record_id, is_poor,
           (SELECT count(*) FROM dim_municipality d WHERE d.municipality_sk = f.municipality_sk) AS places,
           (SELECT count(*) FROM dim_person d WHERE d.person_sk = f.person_sk) AS persons,
           (SELECT count(*) FROM dim_tier d WHERE d.tier_sk = f.tier_sk) AS tiers,
           (SELECT count(*) FROM dim_area d WHERE d.area_sk = f.area_sk) AS areas,
           (SELECT count(*) FROM dim_period d WHERE d.period_sk = f.period_sk) AS periods
    FROM survey_facts f
)
SELECT concat_ws(',', CASE places WHEN 0 THEN 'municipality' END, CASE persons WHEN 0 THEN 'person' END,
                 CASE tiers WHEN 0 THEN 'tier' END, CASE areas WHEN 0 THEN 'area' END,
                 CASE periods WHEN 0 THEN 'period' END) AS missing_dims,
       count(*) AS facts, count(DISTINCT record_id) AS distinct_records,
       count(*) FILTER (is_poor = 1) AS poor,
       count(*) FILTER (places * persons * tiers * areas > 0) AS dashboard_rows,
       sum(greatest(periods, 1))::BIGINT AS wide_rows
FROM checked
GROUP BY missing_dims
