-- uses: clean_extracts
WITH ordered AS (
    SELECT dataset, catalog_number, month, sum(actual) AS orders
    FROM clean_extracts
    WHERE catalog_number IS NOT NULL AND month BETWEEN DATE '2022-09-01' AND DATE '2024-08-01'
    GROUP BY ALL
    HAVING orders > 0
)
SELECT dataset, catalog_number, count(*) AS selling_months,
       date_diff('month', min(month), DATE '2024-09-01') / count(*) AS order_interval,
       pow(stddev_samp(orders) / avg(orders), 2) AS size_cv2,
       CASE
           WHEN selling_months = 1 THEN 'single'
           WHEN round(order_interval, 9) <= 1.32
               THEN if(round(size_cv2, 9) <= 0.49, 'smooth', 'erratic')
           ELSE if(round(size_cv2, 9) <= 0.49, 'intermittent', 'lumpy')
       END AS pattern
FROM ordered
GROUP BY dataset, catalog_number
