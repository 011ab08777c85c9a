-- uses: clean_history
SELECT portfolio_id, month, item_count, actual,
       1 - df_err / nullif(actual, 0) AS df_acc, 1 - stat_err / nullif(actual, 0) AS stat_acc,
       df_acc - stat_acc AS fva,
       1 - sum(df_err) OVER pooled / nullif(sum(actual) OVER pooled, 0) AS df_acc_3m,
       sum(stat_err - df_err) OVER pooled / nullif(sum(actual) OVER pooled, 0) AS fva_3m
FROM (
    SELECT portfolio_id, month, count(DISTINCT item) AS item_count, sum(actual) AS actual,
           sum(abs(actual - l2_df)) AS df_err, sum(abs(actual - l2_stat)) AS stat_err
    FROM clean_history GROUP BY portfolio_id, month
)
WINDOW pooled AS (PARTITION BY portfolio_id ORDER BY month RANGE INTERVAL 2 MONTHS PRECEDING)
