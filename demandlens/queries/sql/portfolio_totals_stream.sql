-- uses: portfolio_scope
SELECT *, if(month <= DATE '2024-08-01', actual, fcst_df) AS blended,
       (actual - l2_df) / nullif(actual, 0) AS df_bias
FROM (
    SELECT portfolio_id, month, count(*) AS row_count, coalesce(sum(actual), 0) AS actual,
           coalesce(sum(l2_df), 0) AS l2_df, coalesce(sum(l2_stat), 0) AS l2_stat,
           coalesce(sum(fcst_df), 0) AS fcst_df
    FROM portfolio_scope
    GROUP BY portfolio_id, month
)
