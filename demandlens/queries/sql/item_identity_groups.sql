WITH RECURSIVE links AS (
    SELECT a.item_key, b.item_key AS other
    FROM dim_product a JOIN dim_product b USING (catalog_number)
    UNION SELECT a.item_key, b.item_key FROM dim_product a JOIN dim_product b USING (item_id)
    UNION SELECT a.item_key, b.item_key FROM dim_product a JOIN dim_product b USING (global_item_id)
), reachable AS (
    SELECT item_key, item_key AS other FROM dim_product
    UNION
    SELECT r.item_key, l.other FROM reachable r JOIN links l ON l.item_key = r.other
)
SELECT r.item_key, min(r.other) AS group_key, count(*) AS group_size,
       count(DISTINCT p.catalog_number) AS catalog_numbers
FROM reachable r JOIN dim_product p ON p.item_key = r.other
GROUP BY r.item_key
