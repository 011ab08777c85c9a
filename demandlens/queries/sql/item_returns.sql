-- uses: portfolio_scope
SELECT portfolio_id, item, ordered, returned, ordered - returned AS actual,
       returned / nullif(ordered, 0) AS return_rate, round(ordered - returned, 9) = 0 AS cancelled
FROM (
    SELECT portfolio_id, item, coalesce(sum(actual) FILTER (actual > 0), 0) AS ordered,
           -sum(actual) FILTER (actual < 0) AS returned
    FROM portfolio_scope
    WHERE item IS NOT NULL AND month BETWEEN DATE '2024-06-01' AND DATE '2024-08-01'
    GROUP BY ALL
)
WHERE returned > 0
