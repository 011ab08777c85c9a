-- uses: last_month_items
SELECT portfolio_id,
       CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY error_rank) AS INTEGER) AS rank,
       item, brand, level7, df_bias_3m, df_err_share_3m
FROM last_month_items
WHERE error_rank <= 80 AND (round(df_bias_3m, 9) < -0.05 OR (a = 0 AND d > 0))
QUALIFY rank <= 10
