-- uses: clean_extracts
WITH months AS (
    SELECT dataset, catalog_number, month, sum(actual) AS orders, sum(fcst_df) AS forecast
    FROM clean_extracts
    WHERE catalog_number IS NOT NULL AND month <= DATE '2025-09-01'
    GROUP BY ALL
)
SELECT dataset, catalog_number, max(month) FILTER (orders > 0) AS last_order_month,
       coalesce(sum(orders) FILTER (month BETWEEN DATE '2024-06-01' AND DATE '2024-08-01'), 0)
           AS actual_3m,
       coalesce(sum(forecast) FILTER (month >= DATE '2024-09-01'), 0) AS forward_forecast,
       CASE
           WHEN forward_forecast <= 0 AND actual_3m > 0 THEN 'unforecast'
           WHEN forward_forecast > 0 AND last_order_month IS NULL THEN 'never_ordered'
           WHEN forward_forecast > 0 AND last_order_month < DATE '2023-09-01' THEN 'dormant'
       END AS gap
FROM months
GROUP BY dataset, catalog_number
HAVING gap IS NOT NULL
