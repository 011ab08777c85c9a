SELECT month, count(*) AS fact_rows, count(*) FILTER (months_late > 0) AS late_rows,
       sum(orders) AS actual, coalesce(sum(orders) FILTER (months_late > 0), 0) AS late_actual,
       late_actual / nullif(sum(orders), 0) AS late_share,
       CAST(max(months_late) AS INTEGER) AS most_months_late
FROM (
    SELECT CAST(date_trunc('month', sales_date) AS DATE) AS month,
           if(isfinite(actual), actual, 0) AS orders,
           greatest(date_diff('month', sales_date, loaded_at - INTERVAL 16 DAY), 0) AS months_late
    FROM warehouse_facts
    WHERE sales_date < DATE '2024-09-01'
)
GROUP BY month
