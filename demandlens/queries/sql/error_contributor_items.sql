-- uses: last_month_items
SELECT portfolio_id,
       CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY error_rank) AS INTEGER) AS rank,
       item, brand, level7, df_acc, df_bias_3m, fva_3m, order_share_3m, df_err_share_3m
FROM last_month_items
WHERE df_err_delta IS NOT NULL
  AND (round(err_ratio, 9) > 1 OR (order_share_3m = 0 AND df_err_share_3m > 0))
QUALIFY rank <= 20
