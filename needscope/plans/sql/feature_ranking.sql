WITH features AS (
    SELECT indicator_code AS feature, flag_no AS place FROM flag_names
    UNION ALL
    VALUES ('sex', 16), ('literacy', 17), ('education', 18), ('pension', 19), ('activity', 20),
           ('area', 21), ('municipality_code', 22)
), judged AS (
    SELECT is_poor, COLUMNS('^i[0-9]+$')::VARCHAR,
           sex, literacy, education, pension, activity, area, municipality_code
    FROM wide_facts
    WHERE is_poor IS NOT NULL
), buckets AS (
    SELECT feature, count(*) / (SELECT count(*) FROM judged) AS share, entropy(is_poor) AS doubt
    FROM judged UNPIVOT INCLUDE NULLS (bucket FOR feature IN (COLUMNS(* EXCLUDE (is_poor))))
    GROUP BY feature, bucket
), gains AS (
    SELECT feature, place, count(share) AS categories, -sum(share * log2(share)) AS own_entropy,
           greatest((SELECT entropy(is_poor) FROM judged) - sum(share * doubt), 0) AS gain
    FROM features LEFT JOIN buckets USING (feature)
    GROUP BY feature, place
)
SELECT feature, categories, round(gain, 6) AS information_gain,
       CASE WHEN categories > 1 THEN round(gain / own_entropy, 6) END AS gain_ratio,
       row_number() OVER (ORDER BY information_gain DESC, place)::INT AS row_rank
FROM gains
