-- uses: item_month_metrics, valid_subscriptions
SELECT portfolio_id, month, franchise, item, level7, brand, country, brand_level, segment, actual,
       l2_df, l2_stat, fcst_df, fcst_stat, df_abs_err, df_acc, stat_acc, fva, fva_3m, df_err_delta
FROM (
    SELECT * FROM item_month_metrics WHERE month = DATE '2024-08-01'
    UNION ALL BY NAME
    SELECT *, CAST(date_trunc('month', sales_date) AS DATE) AS month
    FROM item_history
    WHERE month <> DATE '2024-08-01'
       OR portfolio_id NOT IN (SELECT portfolio_id FROM valid_subscriptions)
)
