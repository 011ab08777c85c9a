-- uses: clean_extracts
WITH filed AS (
    SELECT dataset, catalog_number, level_name, level_value, month, actual,
           count(DISTINCT [level_value]) OVER (
               PARTITION BY dataset, catalog_number, level_name, month
           ) AS values_that_month
    FROM clean_extracts
    UNPIVOT INCLUDE NULLS (level_value FOR level_name IN (
        business_sector, business_unit, franchise, product_line, level5, level6, level7
    ))
    WHERE catalog_number IS NOT NULL
)
SELECT dataset, catalog_number, level_name, level_value, count(*) AS row_count,
       min(month) AS first_month, max(month) AS last_month,
       CAST(count(DISTINCT month) FILTER (values_that_month > 1) AS INTEGER) AS shared_months,
       coalesce(sum(actual), 0) AS actual
FROM filed
GROUP BY dataset, catalog_number, level_name, level_value
QUALIFY count(*) OVER (PARTITION BY dataset, catalog_number, level_name) > 1
