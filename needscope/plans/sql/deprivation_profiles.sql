WITH counted AS (
    SELECT municipality_sk,
           concat(i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15) AS profile,
           count(*) AS people
    FROM survey_facts JOIN dim_municipality USING (municipality_sk)
    WHERE is_poor = 1 AND length(profile) = 15
    GROUP BY ALL
)
SELECT municipality_sk, row_number() OVER (place ORDER BY people DESC, profile)::INT AS row_rank,
       profile, people, people / sum(people) OVER place AS share, count(*) OVER place AS profiles
FROM counted
WINDOW place AS (PARTITION BY municipality_sk)
QUALIFY row_rank <= 5
