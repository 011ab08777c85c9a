SELECT dataset, column_name, count(*) AS row_count,
       count(*) FILTER (x IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(x)) AS nonfinite_count,
       count(*) FILTER (x = 0) AS zero_count,
       count(*) FILTER (isfinite(x) AND x < 0) AS negative_count,
       min(x) FILTER (isfinite(x)) AS min_value,
       max(x) FILTER (isfinite(x)) AS max_value,
       CAST(date_trunc('month', min(sales_date) FILTER (isfinite(x))) AS DATE) AS first_month,
       CAST(date_trunc('month', max(sales_date) FILTER (isfinite(x))) AS DATE) AS last_month
FROM demand_extracts UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    uom, asp, actual, actual_value, l0_df, l1_df, l2_df, l2_stat, fcst_df, fcst_stat,
    fcst_stat_prelim, fcst_df_value))
GROUP BY dataset, column_name
