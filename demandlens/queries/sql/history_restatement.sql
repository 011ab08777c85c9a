-- uses: clean_history, portfolio_scope, valid_subscriptions
WITH earlier AS (
    SELECT portfolio_id, item, month, sum(actual) AS was
    FROM clean_history SEMI JOIN valid_subscriptions USING (portfolio_id)
    WHERE item IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT portfolio_id, item, month, coalesce(sum(actual), 0) AS today
    FROM portfolio_scope GROUP BY ALL
)
SELECT portfolio_id, month, count(*) AS stored_items,
       count(*) FILTER (round(coalesce(today, 0) - was, 9) <> 0) AS restated_items,
       count(*) - count(today) AS vanished_items, sum(was) AS stored_actual,
       coalesce(sum(today), 0) AS current_actual,
       sum(abs(coalesce(today, 0) - was)) AS abs_restatement
FROM earlier LEFT JOIN latest USING (portfolio_id, item, month)
GROUP BY portfolio_id, month
