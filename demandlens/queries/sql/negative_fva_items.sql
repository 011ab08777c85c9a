-- uses: last_month_items
SELECT portfolio_id,
       CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY error_rank) AS INTEGER) AS rank,
       item, brand, level7, df_acc_3m, stat_acc_3m, fva_3m, df_err_share_3m
FROM last_month_items
WHERE round(fva_3m, 9) < -0.005
QUALIFY rank <= 10
