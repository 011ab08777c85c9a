-- uses: item_cells
WITH lines AS (
    SELECT dataset, level5, count(*) AS train_cells,
           if(count(DISTINCT l2_df) > 1, regr_intercept(actual, l2_df), avg(actual - l2_df))
               AS intercept,
           if(count(DISTINCT l2_df) > 1, regr_slope(actual, l2_df), 1) AS slope
    FROM item_cells WHERE month <= DATE '2024-05-01'
    GROUP BY dataset, level5
)
SELECT l.dataset, l.level5, train_cells, count(c.month) AS test_cells, intercept, slope,
       coalesce(sum(abs(actual - l2_df)), 0) AS df_abs_err,
       coalesce(sum(abs(actual - greatest(intercept + slope * l2_df, 0))), 0) AS corrected_abs_err
FROM lines l
LEFT JOIN item_cells c ON c.dataset = l.dataset AND c.level5 IS NOT DISTINCT FROM l.level5
                      AND c.month BETWEEN DATE '2024-06-01' AND DATE '2024-08-01'
GROUP BY l.dataset, l.level5, train_cells, intercept, slope
