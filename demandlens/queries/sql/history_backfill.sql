SELECT portfolio_id, item, month, brand, segment, actual, df_acc, stat_acc, fva, df_bias_3m, fva_3m,
       df_err_share_3m, df_err_delta
FROM (
    SELECT * FROM (${item_month_metrics}) WHERE month = DATE '2024-08-01'
    UNION ALL SELECT * FROM (${item_month_metrics -1}) WHERE month = DATE '2024-07-01'
    UNION ALL SELECT * FROM (${item_month_metrics -2}) WHERE month = DATE '2024-06-01'
    UNION ALL SELECT * FROM (${item_month_metrics -3}) WHERE month = DATE '2024-05-01'
    UNION ALL SELECT * FROM (${item_month_metrics -4}) WHERE month = DATE '2024-04-01'
    UNION ALL SELECT * FROM (${item_month_metrics -5}) WHERE month = DATE '2024-03-01'
)
