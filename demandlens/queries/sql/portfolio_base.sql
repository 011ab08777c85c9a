-- uses: portfolio_scope, brand_level_choice
SELECT *, if(month <= DATE '2024-08-01', actual, fcst_df) AS blended
FROM (
    SELECT portfolio_id, franchise, item, level7,
           if(brand_level = 'level5', level5, level6) AS brand, month,
           coalesce(sum(actual), 0) AS actual, coalesce(sum(l0_df), 0) AS l0_df,
           coalesce(sum(l1_df), 0) AS l1_df, coalesce(sum(l2_df), 0) AS l2_df,
           coalesce(sum(l2_stat), 0) AS l2_stat, coalesce(sum(fcst_df), 0) AS fcst_df,
           coalesce(sum(fcst_stat), 0) AS fcst_stat,
           coalesce(sum(fcst_stat_prelim), 0) AS fcst_stat_prelim,
           coalesce(sum(fcst_df_value), 0) AS fcst_df_value
    FROM portfolio_scope JOIN brand_level_choice USING (portfolio_id)
    GROUP BY ALL
)
