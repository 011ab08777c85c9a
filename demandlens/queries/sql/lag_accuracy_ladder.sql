-- uses: clean_extracts
WITH cells AS (
    SELECT dataset, franchise, catalog_number, month, coalesce(sum(actual), 0) AS actual,
           coalesce(sum(l2_stat), 0) AS l2_stat, coalesce(sum(l2_df), 0) AS l2_df,
           coalesce(sum(l1_df), 0) AS l1_df, coalesce(sum(l0_df), 0) AS l0_df
    FROM clean_extracts
    WHERE month BETWEEN DATE '2023-09-01' AND DATE '2024-08-01'
    GROUP BY ALL
), steps AS (
    SELECT dataset, franchise,
           list_position(['l2_stat', 'l2_df', 'l1_df', 'l0_df'], forecast) AS step, forecast,
           sum(actual) AS actual, sum(abs(actual - x)) AS abs_err,
           1 - sum(abs(actual - x)) / nullif(sum(actual), 0) AS accuracy,
           (sum(actual) - sum(x)) / nullif(sum(actual), 0) AS bias
    FROM cells UNPIVOT (x FOR forecast IN (l2_stat, l2_df, l1_df, l0_df))
    GROUP BY dataset, franchise, forecast
)
SELECT *,
       accuracy - lag(accuracy) OVER (PARTITION BY dataset, franchise ORDER BY step) AS value_added
FROM steps
