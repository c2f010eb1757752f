WITH clustered AS (
    SELECT stored_cluster, flag_no, flag FROM wide_flags
    WHERE stored_cluster IS NOT NULL
      AND i1 + i2 + i3 + i4 + i5 + i6 + i7 + i8 + i9 + i10 + i11 + i12 + i13 + i14 + i15 IS NOT NULL
), centres AS (
    SELECT * FROM (SELECT stored_cluster, flag_no, avg(flag) AS share FROM clustered GROUP BY ALL)
    JOIN (SELECT flag_no, nullif(var_samp(flag), 0) AS variance FROM clustered GROUP BY ALL) USING (flag_no)
), changes AS (
    SELECT change_id, record_id, [i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15] AS flags
    FROM trimmed_changes
), nearest AS (
    SELECT change_id, stored_cluster AS segment,
           sum(coalesce(((flags[flag_no] = '1')::INT - share) ^ 2 / variance, 0)) AS distance
    FROM changes JOIN centres ON flags[flag_no] IN ('0', '1')
    GROUP BY change_id, stored_cluster
    HAVING count(*) = 15
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY round(distance, 10), stored_cluster) = 1
)
SELECT change_id, record_id, segment, distance FROM changes LEFT JOIN nearest USING (change_id)
