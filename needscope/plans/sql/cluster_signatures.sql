WITH thousandths AS (
    SELECT stored_cluster, flag_no, indicator_code, round(1000 * sum(flag) / count(*)) AS inside,
           round(1000 * sum(sum(flag)) OVER (PARTITION BY flag_no) / sum(count(*)) OVER (PARTITION BY flag_no))
               AS everywhere
    FROM wide_flags
    WHERE stored_cluster IS NOT NULL
      AND i1 + i2 + i3 + i4 + i5 + i6 + i7 + i8 + i9 + i10 + i11 + i12 + i13 + i14 + i15 IS NOT NULL
    GROUP BY stored_cluster, flag_no, indicator_code
)
SELECT stored_cluster,
       row_number() OVER (PARTITION BY stored_cluster ORDER BY everywhere - inside, flag_no)::INT AS row_rank,
       indicator_code, indicator_label, inside / 1000 AS cluster_mean, everywhere / 1000 AS overall_mean,
       (inside - everywhere) / 1000 AS excess
FROM thousandths LEFT JOIN indicator_catalog USING (indicator_code)
QUALIFY row_rank <= 3
