-- uses: clean_extracts
SELECT CAST(3 - grouping(franchise) - grouping(product_line) - grouping(level5) AS INTEGER)
           AS depth,
       dataset, franchise, product_line, level5, sum(a) AS actual,
       sum(abs(a - d)) AS df_abs_err, sum(abs(a - s)) AS stat_abs_err,
       1 - sum(abs(a - d)) / nullif(sum(a), 0) AS df_acc,
       1 - sum(abs(a - s)) / nullif(sum(a), 0) AS stat_acc,
       (sum(a) - sum(d)) / nullif(sum(a), 0) AS df_bias
FROM (
    SELECT dataset, franchise, product_line, level5, catalog_number, month,
           coalesce(sum(actual), 0) AS a, coalesce(sum(l2_df), 0) AS d,
           coalesce(sum(l2_stat), 0) AS s
    FROM clean_extracts
    WHERE month BETWEEN DATE '2024-06-01' AND DATE '2024-08-01'
    GROUP BY ALL
)
GROUP BY dataset, ROLLUP (franchise, product_line, level5)
