-- uses: valid_subscriptions, usage_log_job
SELECT portfolio_id, count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type = 'copy') AS copy_count,
       count(DISTINCT CAST(ts AS DATE)) AS active_days, max(ts) AS last_seen
FROM valid_subscriptions
LEFT JOIN usage_log_job ON title = locations || ' - ' || products
                       AND CAST(ts AS DATE) BETWEEN DATE '2024-06-18' AND DATE '2024-09-15'
GROUP BY portfolio_id
