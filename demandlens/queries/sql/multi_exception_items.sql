-- uses: item_table_entries, xyz_segments
SELECT portfolio_id, item, list_sort(list(DISTINCT list_name)) AS lists,
       CAST(count(DISTINCT list_name) AS INTEGER) AS list_count, min(rank) AS best_rank, segment
FROM item_table_entries LEFT JOIN xyz_segments USING (portfolio_id, item)
WHERE NOT is_fallback
GROUP BY portfolio_id, item, segment
HAVING list_count > 1
