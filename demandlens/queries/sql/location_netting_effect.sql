-- uses: clean_extracts
WITH countries AS (
    SELECT dataset, catalog_number, country, month, coalesce(sum(actual), 0) AS orders,
           orders - coalesce(sum(l2_df), 0) AS err
    FROM clean_extracts
    WHERE catalog_number IS NOT NULL AND month BETWEEN DATE '2024-06-01' AND DATE '2024-08-01'
    GROUP BY dataset, catalog_number, country, month
), netted AS (
    SELECT dataset, catalog_number, sum(abs(err)) AS netted_abs_err
    FROM (SELECT dataset, catalog_number, month, sum(err) AS err FROM countries GROUP BY ALL)
    GROUP BY ALL
)
SELECT dataset, catalog_number, count(DISTINCT [country]) AS country_count, sum(orders) AS actual,
       netted_abs_err, sum(abs(err)) AS country_abs_err,
       country_abs_err - netted_abs_err AS hidden_err
FROM countries JOIN netted USING (dataset, catalog_number)
GROUP BY dataset, catalog_number, netted_abs_err
