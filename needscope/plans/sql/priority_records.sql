WITH records AS (
    SELECT DISTINCT record_id, municipality_sk, score,
           list_sum([0, i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15])::INT AS deprivations,
           tier
    FROM wide_facts
    WHERE score IS NOT NULL AND municipality_code IS NOT NULL
)
SELECT *, row_number() OVER (place ORDER BY score DESC, deprivations DESC, record_id) AS row_rank,
       count(*) OVER place AS candidates
FROM records
WINDOW place AS (PARTITION BY municipality_sk)
QUALIFY row_rank <= (candidates + 9) // 10
