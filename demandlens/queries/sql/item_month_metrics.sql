-- uses: item_month_accuracy, item_month_deltas, brand_level_choice, xyz_segments, item_scorecard
SELECT m.portfolio_id, m.item, m.month, franchise, level7, brand, brand_level, segment,
       m.* EXCLUDE (portfolio_id, item, month, franchise, level7, brand),
       order_share_3m, df_err_share_3m, stat_err_share_3m, err_ratio, df_bias_3m, stat_bias_3m,
       df_acc_3m, stat_acc_3m, fva_3m, df_acc_delta, stat_acc_delta, df_err_delta, stat_err_delta
FROM item_month_accuracy m
JOIN item_month_deltas USING (portfolio_id, item, month)
JOIN brand_level_choice USING (portfolio_id)
LEFT JOIN xyz_segments USING (portfolio_id, item)
LEFT JOIN item_scorecard s ON s.portfolio_id = m.portfolio_id AND s.item = m.item
                          AND m.month BETWEEN DATE '2024-06-01' AND DATE '2024-08-01'
