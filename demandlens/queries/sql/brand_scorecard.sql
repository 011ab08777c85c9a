-- uses: brand_month_accuracy
SELECT portfolio_id, brand, actual, l2_df,
       actual / nullif(sum(actual) OVER portfolio, 0) AS order_share,
       df_abs_err / nullif(sum(df_abs_err) OVER portfolio, 0) AS df_err_share,
       df_acc - stat_acc AS fva, (actual - l2_df) / nullif(actual, 0) AS bias
FROM brand_month_accuracy
WHERE month = DATE '2024-08-01'
WINDOW portfolio AS (PARTITION BY portfolio_id)
