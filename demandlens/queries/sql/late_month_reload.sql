-- uses: wanted_facts, demand_extract
SELECT dataset, month, reloaded, row_count, actual_before, actual_after
FROM (SELECT dataset, month, count(*) AS row_count FROM demand_extract GROUP BY ALL)
JOIN (
    SELECT dataset, month, bool_or(loaded_at >= TIMESTAMP '2024-09-03') AS reloaded,
           coalesce(sum(actual) FILTER (loaded_at < TIMESTAMP '2024-09-03'), 0) AS actual_before,
           coalesce(sum(actual), 0) AS actual_after
    FROM wanted_facts GROUP BY ALL
) USING (dataset, month)
