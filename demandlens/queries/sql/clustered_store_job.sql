-- uses: top_volume_items, brand_level_choice
SELECT portfolio_id, brand_level, item, rank, volume
FROM top_volume_items
JOIN brand_level_choice USING (portfolio_id)
