SELECT portfolio_id, item, CAST(date_trunc('month', sales_date) AS DATE) AS month,
       if(isfinite(actual), actual, 0) AS actual, if(isfinite(l2_df), l2_df, 0) AS l2_df,
       if(isfinite(l2_stat), l2_stat, 0) AS l2_stat
FROM (SELECT DISTINCT * FROM item_history)
