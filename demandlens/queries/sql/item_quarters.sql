-- uses: item_month_accuracy
SELECT portfolio_id, item, sum(actual) AS a, sum(df_abs_err) AS e, sum(stat_abs_err) AS f,
       sum(l2_df) AS d, sum(l2_stat) AS s,
       sum(actual) / sum(sum(actual)) OVER portfolio AS order_share,
       sum(df_abs_err) / sum(sum(df_abs_err)) OVER portfolio AS df_share,
       sum(stat_abs_err) / sum(sum(stat_abs_err)) OVER portfolio AS stat_share
FROM item_month_accuracy
WHERE month BETWEEN DATE '2024-06-01' AND DATE '2024-08-01'
GROUP BY portfolio_id, item
WINDOW portfolio AS (PARTITION BY portfolio_id)
