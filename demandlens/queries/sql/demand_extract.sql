-- uses: demand_extract_stream
SELECT * EXCLUDE (item_id, global_item_id) FROM demand_extract_stream
