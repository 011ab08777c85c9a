-- uses: csv_extract_load
WITH demand_extracts AS (
    SELECT 'csv_delivery' AS dataset, * RENAME (month AS sales_date) FROM csv_extract_load
), redirected AS (
    SELECT * REPLACE (if(dataset <> '', 'csv_delivery', NULL) AS dataset) FROM main.subscriptions
), subscriptions AS (
    SELECT * FROM redirected
)
SELECT * FROM (${portfolio_report_job})
