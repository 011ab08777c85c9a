-- uses: item_cells
WITH RECURSIVE months AS (
    SELECT dataset, catalog_number, date_diff('month', DATE '2024-09-01', month) AS t,
           sum(actual) AS a, sum(l2_stat) AS s, sum(l2_df) AS d
    FROM item_cells WHERE month <= DATE '2024-08-01'
    GROUP BY ALL
), levels AS (
    SELECT dataset, catalog_number, min(t) AS t, arg_min(a, t) AS a, arg_min(s, t) AS s,
           arg_min(d, t) AS d, arg_min(a, t) AS level
    FROM months GROUP BY dataset, catalog_number
    UNION ALL
    SELECT l.dataset, l.catalog_number, l.t + 1, coalesce(m.a, 0), coalesce(m.s, 0),
           coalesce(m.d, 0), 0.3 * coalesce(m.a, 0) + 0.7 * l.level
    FROM levels l
    LEFT JOIN months m ON m.dataset = l.dataset AND m.catalog_number = l.catalog_number
                      AND m.t = l.t + 1
    WHERE l.t < -1
), benchmarked AS (
    SELECT *, lag(level, 3) OVER (PARTITION BY dataset, catalog_number ORDER BY t) AS smoothed,
           t >= -12 AND smoothed IS NOT NULL AS scored
    FROM levels
)
SELECT dataset, catalog_number, CAST(count(*) FILTER (scored) AS INTEGER) AS scored_months,
       arg_max(level, t) AS final_level, coalesce(sum(a) FILTER (scored), 0) AS actual,
       coalesce(sum(abs(a - smoothed)) FILTER (scored), 0) AS smooth_abs_err,
       coalesce(sum(abs(a - s)) FILTER (scored), 0) AS stat_abs_err,
       coalesce(sum(abs(a - d)) FILTER (scored), 0) AS df_abs_err
FROM benchmarked
GROUP BY dataset, catalog_number
