-- uses: item_quarters
SELECT portfolio_id, item, a AS actual_3m, e AS df_abs_err_3m, f AS stat_abs_err_3m,
       if(isfinite(order_share), order_share, NULL) AS order_share_3m,
       if(isfinite(df_share), df_share, NULL) AS df_err_share_3m,
       if(isfinite(stat_share), stat_share, NULL) AS stat_err_share_3m,
       if(isfinite(df_share / order_share), df_share / order_share, NULL) AS err_ratio,
       (a - d) / nullif(a, 0) AS df_bias_3m, (a - s) / nullif(a, 0) AS stat_bias_3m,
       CASE WHEN a <> 0 THEN greatest(1 - e / a, 0) WHEN e > 0 THEN 0 END AS df_acc_3m,
       CASE WHEN a <> 0 THEN greatest(1 - f / a, 0) WHEN f > 0 THEN 0 END AS stat_acc_3m,
       df_acc_3m - stat_acc_3m AS fva_3m
FROM item_quarters
