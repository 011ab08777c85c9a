WITH sums AS (
    SELECT catalog_number, sum(if(isfinite(actual), actual, 0)) AS actual_3m,
           sum(if(isfinite(l2_df), l2_df, 0)) AS l2_df_3m,
           (actual_3m - l2_df_3m) / nullif(actual_3m, 0) AS df_bias_3m,
           coalesce(round(df_bias_3m, 9), -sign(l2_df_3m)) AS judged
    FROM warehouse_facts JOIN dim_product USING (item_key)
    WHERE catalog_number IS NOT NULL
      AND CAST(sales_date AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-08-31'
    GROUP BY catalog_number
)
SELECT catalog_number, if(judged < 0, 'over', 'under') AS direction, actual_3m, l2_df_3m, df_bias_3m
FROM sums
WHERE abs(judged) > 0.05
