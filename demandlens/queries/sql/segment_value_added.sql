-- uses: item_scorecard, xyz_segments
SELECT portfolio_id, segment, count(*) AS item_count,
       count(*) FILTER (round(fva_3m, 9) < -0.005) AS negative_fva_count,
       sum(actual_3m) AS actual_3m,
       1 - sum(df_abs_err_3m) / nullif(sum(actual_3m), 0) AS df_acc,
       1 - sum(stat_abs_err_3m) / nullif(sum(actual_3m), 0) AS stat_acc,
       df_acc - stat_acc AS fva
FROM item_scorecard JOIN xyz_segments USING (portfolio_id, item)
GROUP BY portfolio_id, segment
