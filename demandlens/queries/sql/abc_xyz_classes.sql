-- uses: clean_extracts
WITH months AS (
    SELECT dataset, catalog_number, month, coalesce(sum(actual), 0) AS actual,
           coalesce(sum(actual_value), 0) AS actual_value
    FROM clean_extracts
    WHERE catalog_number IS NOT NULL AND month BETWEEN DATE '2023-10-01' AND DATE '2024-09-01'
    GROUP BY ALL
), items AS (
    SELECT dataset, catalog_number, sum(actual_value) AS order_value,
           stddev_samp(actual) / nullif(avg(actual), 0) AS cv
    FROM months GROUP BY ALL
), placed AS (
    SELECT *, round(
        (sum(order_value) OVER (PARTITION BY dataset ORDER BY order_value DESC, catalog_number)
            - order_value)
        / sum(greatest(order_value, 0)) OVER (PARTITION BY dataset), 9) AS share_before
    FROM items
)
SELECT dataset, catalog_number, order_value, cv,
       CASE WHEN order_value > 0 AND share_before < 0.8 THEN 'A'
            WHEN order_value > 0 AND share_before < 0.95 THEN 'B' ELSE 'C' END AS abc,
       CASE WHEN round(cv, 9) <= 0.4 THEN 'X' WHEN round(cv, 9) <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM placed
