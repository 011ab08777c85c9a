-- uses: demand_extract
WITH demand_extracts AS (
    SELECT * RENAME (month AS sales_date) FROM demand_extract
)
SELECT *, true AS listed FROM (${portfolio_report_job})
UNION ALL BY NAME
SELECT portfolio_id, actual FROM (${item_month_metrics}) WHERE month = DATE '2024-08-01'
