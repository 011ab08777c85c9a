-- uses: portfolio_base, top_volume_items
SELECT portfolio_id, count(DISTINCT item) AS item_count,
       count(DISTINCT item) FILTER (rank > 0) AS scored_items, sum(actual) AS actual,
       coalesce(sum(actual) FILTER (rank > 0), 0) AS scored_actual,
       sum(abs(actual - l2_df)) AS df_abs_err,
       coalesce(sum(abs(actual - l2_df)) FILTER (rank > 0), 0) AS scored_abs_err,
       scored_abs_err / nullif(df_abs_err, 0) AS error_coverage
FROM portfolio_base LEFT JOIN top_volume_items USING (portfolio_id, item)
WHERE month BETWEEN DATE '2024-06-01' AND DATE '2024-08-01'
GROUP BY portfolio_id
