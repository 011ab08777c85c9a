-- uses: item_table_entries, usage_log_job
SELECT portfolio_id, list_name, item, count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type = 'copy') AS copy_count, min(ts) AS first_seen
FROM (SELECT DISTINCT portfolio_id, list_name, section_name, item FROM item_table_entries) e
JOIN subscriptions USING (portfolio_id)
LEFT JOIN usage_log_job u ON u.section_name = e.section_name AND u.catalog_number = e.item
                         AND u.title = locations || ' - ' || products
                         AND u.ts >= TIMESTAMP '2024-09-16'
GROUP BY ALL
