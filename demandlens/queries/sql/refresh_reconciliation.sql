-- uses: clean_extracts, demand_extract
WITH sides AS (
    SELECT dataset, month, actual, false AS fresh FROM clean_extracts
    UNION ALL
    SELECT dataset, month, actual, true FROM demand_extract
), months AS (
    SELECT dataset, month,
           count(*) FILTER (NOT fresh) AS stored_rows, count(*) FILTER (fresh) AS fresh_rows,
           coalesce(sum(actual) FILTER (NOT fresh), 0) AS stored_actual,
           coalesce(sum(actual) FILTER (fresh), 0) AS fresh_actual
    FROM sides GROUP BY ALL
)
SELECT dataset, month,
       CASE WHEN stored_rows = 0 THEN 'added'
            WHEN fresh_rows > 0 THEN 'replaced'
            WHEN month <= DATE '2024-07-01' THEN 'kept'
            WHEN dataset NOT IN (SELECT dataset FROM extract_specs) THEN 'kept'
            ELSE 'dropped' END AS action,
       stored_rows, fresh_rows, stored_actual, fresh_actual,
       if(stored_rows > 0 AND fresh_rows > 0, fresh_actual - stored_actual, NULL) AS restated
FROM months
