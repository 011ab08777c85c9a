-- uses: scored_base
SELECT portfolio_id, brand, month, sum(actual) AS actual, sum(l2_df) AS l2_df,
       sum(l2_stat) AS l2_stat, sum(fcst_df) AS fcst_df, sum(fcst_stat) AS fcst_stat,
       sum(df_abs_err) AS df_abs_err, sum(stat_abs_err) AS stat_abs_err,
       1 - sum(df_abs_err) / nullif(sum(actual), 0) AS df_acc,
       1 - sum(stat_abs_err) / nullif(sum(actual), 0) AS stat_acc
FROM scored_base
WHERE actual <> 0 OR l2_df <> 0 OR l2_stat <> 0 OR fcst_df <> 0 OR fcst_stat <> 0
GROUP BY portfolio_id, brand, month
