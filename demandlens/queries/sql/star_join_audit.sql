WITH judged AS (
    SELECT CAST(date_trunc('month', sales_date) AS DATE) AS month,
           if(isfinite(actual), actual, 0) AS orders,
           (SELECT count(*) FROM dim_product p WHERE p.item_key = f.item_key) AS products,
           (SELECT count(*) FROM dim_location l WHERE l.location_key = f.location_key) AS sites,
           (SELECT count(*) FROM dim_matrix m WHERE m.matrix_key = f.matrix_key) AS pairs
    FROM warehouse_facts f
)
SELECT month,
       CASE WHEN products = 0 THEN 'no_product' WHEN sites = 0 THEN 'no_location'
            WHEN pairs = 0 THEN 'no_matrix' WHEN pairs > 1 THEN 'multiplied'
            ELSE 'ok' END AS outcome,
       count(*) AS fact_rows, CAST(sum(products * sites * pairs) AS BIGINT) AS joined_rows,
       sum(orders) AS actual, sum(orders * products * sites * pairs) AS joined_actual
FROM judged
GROUP BY ALL
