-- uses: item_trend, valid_subscriptions
WITH requests AS (
    SELECT portfolio_id, catalog_number AS item, count(DISTINCT event_id) AS click_count
    FROM report_interactions JOIN valid_subscriptions ON title = locations || ' - ' || products
    WHERE event_type = 'click' AND catalog_number IS NOT NULL
    GROUP BY ALL
)
SELECT portfolio_id, item, month, click_count,
       sum(quantity) FILTER (series = 'actual') AS actual,
       sum(quantity) FILTER (series = 'l2_df') AS l2_df,
       sum(quantity) FILTER (series = 'l2_stat') AS l2_stat,
       sum(quantity) FILTER (series = 'fcst_df') AS fcst_df,
       sum(quantity) FILTER (series = 'fcst_stat') AS fcst_stat
FROM requests LEFT JOIN item_trend USING (portfolio_id, item)
GROUP BY ALL
