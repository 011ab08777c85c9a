-- uses: clean_extracts
WITH amounts AS (
    SELECT dataset, level5, catalog_number, year(month) AS own_year,
           unnest([year(month), year(month) + 1]) AS calendar_year,
           coalesce(if(month <= DATE '2024-08-01', actual, fcst_df), 0) AS units,
           coalesce(if(month <= DATE '2024-08-01', actual_value, fcst_df_value), 0) AS money
    FROM clean_extracts
), items AS (
    SELECT dataset, level5, catalog_number, calendar_year,
           sum(if(own_year < calendar_year, units, 0)) AS u0,
           sum(if(own_year = calendar_year, units, 0)) AS u1,
           sum(if(own_year < calendar_year, money, 0)) AS v0,
           sum(if(own_year = calendar_year, money, 0)) AS v1,
           round(u0, 9) > 0 AND round(u1, 9) > 0 AS continues
    FROM amounts WHERE calendar_year IN (2024, 2025)
    GROUP BY dataset, level5, catalog_number, calendar_year
), brands AS (
    SELECT dataset, level5, CAST(calendar_year AS INTEGER) AS calendar_year,
           sum(v0) AS prior_value, sum(v1) AS year_value,
           sum(if(continues, (u1 - u0) * v0 / u0, 0)) AS by_volume,
           sum(if(continues, v1 - u1 * v0 / u0, 0)) AS by_price,
           sum(if(continues, 0, v1 - v0)) AS by_range
    FROM items GROUP BY ALL
)
SELECT dataset, level5, calendar_year, prior_value, year_value,
       if(abs(by_volume) > 0.0001, by_volume, 0) AS volume_effect,
       if(abs(by_price) > 0.0001, by_price, 0) AS price_effect,
       if(abs(by_range) > 0.0001, by_range, 0) AS range_effect
FROM brands
