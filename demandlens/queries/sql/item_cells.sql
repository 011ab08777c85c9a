-- uses: clean_extracts
SELECT dataset, level5, catalog_number, month, coalesce(sum(actual), 0) AS actual,
       coalesce(sum(l2_df), 0) AS l2_df, coalesce(sum(l2_stat), 0) AS l2_stat,
       coalesce(sum(fcst_df), 0) AS fcst_df, coalesce(sum(fcst_stat), 0) AS fcst_stat
FROM clean_extracts
WHERE catalog_number IS NOT NULL
GROUP BY ALL
