-- uses: clean_extracts
WITH cells AS (
    SELECT dataset, franchise, coalesce(sum(actual), 0) AS orders,
           coalesce(sum(l2_df), 0) AS planned, coalesce(sum(l2_stat), 0) AS baseline
    FROM clean_extracts
    WHERE catalog_number IS NOT NULL AND month BETWEEN DATE '2023-09-01' AND DATE '2024-08-01'
    GROUP BY dataset, franchise, catalog_number, month
)
SELECT dataset, franchise, if(planned > baseline, 'raised', 'lowered') AS direction,
       CASE
           WHEN 10 * abs(planned - baseline) <= abs(baseline) THEN 'small'
           WHEN 2 * abs(planned - baseline) <= abs(baseline) THEN 'medium'
           ELSE 'large'
       END AS size,
       count(*) AS overrides,
       count(*) FILTER (abs(orders - planned) < abs(orders - baseline)) AS improved,
       sum(orders) AS actual,
       sum(abs(orders - planned)) AS df_abs_err,
       sum(abs(orders - baseline)) AS stat_abs_err,
       (stat_abs_err - df_abs_err) / nullif(actual, 0) AS fva
FROM cells
WHERE planned <> baseline
GROUP BY dataset, franchise, direction, size
