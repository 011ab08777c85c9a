-- uses: item_table_entries, item_month_accuracy, top_volume_items
WITH figures AS (
    SELECT portfolio_id, item,
           sum(if(month < DATE '2024-09-01', actual, 0)) AS actual_before,
           sum(if(month < DATE '2024-09-01', 0, actual)) AS actual_after,
           sum(if(month < DATE '2024-09-01', df_abs_err, 0)) AS err_before,
           sum(if(month < DATE '2024-09-01', 0, df_abs_err)) AS err_after
    FROM item_month_accuracy
    WHERE month BETWEEN DATE '2024-06-01' AND DATE '2024-11-01'
    GROUP BY ALL
), lists AS (
    SELECT portfolio_id, list_name, count(*) AS item_count,
           sum(actual_before) AS actual_before, sum(actual_after) AS actual_after,
           sum(err_before) AS err_before, sum(err_after) AS err_after
    FROM item_table_entries JOIN figures USING (portfolio_id, item)
    WHERE list_name <> 'fidelity_items' AND NOT is_fallback
    GROUP BY ALL
), baselines AS (
    SELECT portfolio_id, list_name, sum(figures.err_after) AS whole,
           sum(if(rank <= item_count, figures.err_after, 0)) AS largest
    FROM figures JOIN top_volume_items USING (portfolio_id, item) JOIN lists USING (portfolio_id)
    GROUP BY ALL
)
SELECT lists.*, if(round(whole, 9) = 0, NULL, err_after / whole) AS err_share_after,
       if(round(whole, 9) = 0, NULL, largest / whole) AS baseline_share
FROM lists JOIN baselines USING (portfolio_id, list_name)
