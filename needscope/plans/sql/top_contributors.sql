WITH totals AS (
    SELECT indicator_code, count(*) FILTER (flag = 1 AND is_poor = 1) AS affected,
           row_number() OVER (ORDER BY affected DESC, flag_no)::INT AS row_rank
    FROM flag_names LEFT JOIN wide_flags USING (flag_no, indicator_code)
    GROUP BY flag_no, indicator_code
), lines AS (
    SELECT row_rank, indicator_code AS contributor, affected FROM totals WHERE row_rank <= 5
    UNION ALL
    SELECT 6, 'rest', sum(affected)::BIGINT FROM totals WHERE row_rank > 5
)
SELECT *, round(10000 * affected / nullif(sum(affected) OVER (), 0)) / 100 AS share_pct,
       round(10000 * sum(affected) OVER (ORDER BY row_rank) / nullif(sum(affected) OVER (), 0)) / 100
           AS running_pct,
       round(10000 * affected / nullif((SELECT max(affected) FROM totals), 0)) / 100 AS relative_pct
FROM lines
