-- uses: joined_facts
SELECT * EXCLUDE (item_id, global_item_id, sales_day, loaded_at)
FROM joined_facts
WHERE sales_day BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
