SELECT municipality_sk, tier, municipality, longitude, latitude, count(*) AS people,
       count(*) / sum(count(*)) OVER (PARTITION BY municipality_sk) AS share
FROM wide_facts
WHERE municipality_code IS NOT NULL
GROUP BY municipality_sk, tier, municipality, longitude, latitude
