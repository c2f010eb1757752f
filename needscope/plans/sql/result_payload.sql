WITH counted AS (
    SELECT area, tier, count(*) AS people,
           dense_rank() OVER (ORDER BY area NULLS FIRST) AS y, dense_rank() OVER (ORDER BY tier NULLS FIRST) AS x
    FROM wide_facts
    GROUP BY area, tier
), cells AS (
    SELECT DISTINCT area, y, unnest(generate_series(1, (SELECT max(x) FROM counted))) AS x FROM counted
), matrix_rows AS (
    SELECT cells.area, y, list(coalesce(people, 0) ORDER BY x) AS counts
    FROM cells LEFT JOIN counted USING (x, y)
    GROUP BY ALL
)
SELECT 'records' AS shape,
       to_json(coalesce(list({area: area, tier: tier, people: people} ORDER BY y, x), []))::VARCHAR AS payload
FROM counted
UNION ALL
SELECT 'lists', to_json({
           area: coalesce(list(area ORDER BY y, x), []),
           tier: coalesce(list(tier ORDER BY y, x), []),
           people: coalesce(list(people ORDER BY y, x), [])})::VARCHAR
FROM counted
UNION ALL
SELECT 'matrix', to_json({
           areas: coalesce(list(area ORDER BY y), []),
           tiers: (SELECT coalesce(list(tier ORDER BY x), []) FROM (SELECT DISTINCT tier, x FROM counted)),
           'values': coalesce(list(counts ORDER BY y), [])})::VARCHAR
FROM matrix_rows
