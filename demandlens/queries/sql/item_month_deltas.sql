-- uses: item_month_accuracy
SELECT portfolio_id, item, month,
       df_acc - lag(df_acc) OVER earlier AS df_acc_delta,
       stat_acc - lag(stat_acc) OVER earlier AS stat_acc_delta,
       df_abs_err - lag(df_abs_err) OVER earlier AS df_err_delta,
       stat_abs_err - lag(stat_abs_err) OVER earlier AS stat_err_delta
FROM item_month_accuracy
WINDOW earlier AS (PARTITION BY portfolio_id, item ORDER BY month)
