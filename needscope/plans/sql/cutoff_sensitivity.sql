WITH judged AS (
    SELECT is_poor, i1 + i2 + i3 + i4 + i5 + i6 + i7 + i8 + i9 + i10 + i11 + i12 + i13 + i14 + i15 AS lacks
    FROM survey_facts
), confusion AS (
    SELECT flag_no::INT AS cutoff,
           count(*) FILTER (lacks >= flag_no AND is_poor = 1) AS tp,
           count(*) FILTER (lacks >= flag_no AND is_poor = 0) AS fp,
           count(*) FILTER (lacks < flag_no AND is_poor = 0) AS tn,
           count(*) FILTER (lacks < flag_no AND is_poor = 1) AS fn,
           nullif(tp + fp + tn + fn, 0) AS n
    FROM flag_names LEFT JOIN judged ON lacks IS NOT NULL
    GROUP BY flag_no
)
SELECT cutoff, tp, fp, tn, fn,
       round(10000 * (tp + fp) / n) / 100 AS headcount_pct,
       round(10000 * (tp + tn) / n) / 100 AS accuracy,
       round((10000 * (tp + fn) * tp / greatest(tp + fp, 1)
              + 10000 * (tn + fp) * tn / greatest(tn + fn, 1)) / n) / 100 AS weighted_precision,
       accuracy AS weighted_recall,
       round((20000 * (tp + fn) * tp / greatest(2 * tp + fp + fn, 1)
              + 20000 * (tn + fp) * tn / greatest(2 * tn + fp + fn, 1)) / n) / 100 AS weighted_f1
FROM confusion
