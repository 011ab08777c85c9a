-- uses: clean_extracts
SELECT dataset, catalog_number, country, month,
       sum(if(month < DATE '2024-09-01', l2_df, fcst_df)) AS entered,
       sum(if(month < DATE '2024-09-01', l2_stat, fcst_stat)) AS baseline,
       if(month < DATE '2024-09-01', 20 * coalesce(sum(actual), 0) < 11 * entered, NULL)
           AS confirmed
FROM clean_extracts
WHERE catalog_number IS NOT NULL AND month BETWEEN DATE '2023-09-01' AND DATE '2025-09-01'
GROUP BY dataset, catalog_number, country, month
HAVING baseline > 0 AND entered >= 7 * baseline
