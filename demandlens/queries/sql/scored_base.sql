-- uses: portfolio_base, top_volume_items
SELECT *, abs(actual - l2_df) AS df_abs_err, abs(actual - l2_stat) AS stat_abs_err
FROM portfolio_base SEMI JOIN top_volume_items USING (portfolio_id, item)
WHERE month BETWEEN DATE '2023-09-01' AND DATE '2025-09-01'
