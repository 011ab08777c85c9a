-- uses: clean_extracts
SELECT dataset, month, count(*) AS row_count, count(DISTINCT catalog_number) AS catalog_numbers,
       coalesce(sum(actual), 0) AS actual, coalesce(sum(fcst_df), 0) AS fcst_df
FROM clean_extracts
WHERE dataset IN (SELECT dataset FROM subscriptions)
GROUP BY ALL
