-- uses: item_month_metrics, item_quarters
SELECT *, row_number() OVER (
           PARTITION BY portfolio_id ORDER BY round(df_err_share_3m, 13) DESC NULLS LAST, item
       ) AS error_rank
FROM item_month_metrics JOIN item_quarters USING (portfolio_id, item)
WHERE month = DATE '2024-08-01'
