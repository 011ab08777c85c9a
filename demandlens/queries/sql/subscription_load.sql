WITH split AS (
    SELECT *,
           coalesce(nullif(report_level, ''), 'catalog_number') AS item_level,
           coalesce(string_split(nullif(locations, ''), ','), []) AS places,
           coalesce(string_split(nullif(products, ''), ','), []) AS goods,
           ['selling_division', 'area', 'group_region', 'region', 'country'] AS location_levels,
           ['business_sector', 'business_unit', 'franchise', 'product_line', 'level5', 'level6',
            'level7', 'catalog_number'] AS product_levels
    FROM subscriptions
)
SELECT portfolio_id,
       CASE WHEN coalesce(dataset, '') = '' THEN 'no_dataset'
            WHEN coalesce(location_level, '') NOT IN location_levels THEN 'bad_location_level'
            WHEN coalesce(product_level, '') NOT IN product_levels THEN 'bad_product_level'
            WHEN item_level NOT IN product_levels THEN 'bad_report_level'
            WHEN len(places) = 0 THEN 'no_locations'
            WHEN len(goods) = 0 THEN 'no_products' END AS problem,
       [x FOR x, i IN places IF list_position(places, x) = i] AS location_values,
       [x FOR x, i IN goods IF list_position(goods, x) = i] AS product_values,
       item_level,
       coalesce(convert_uom = 1, false) AS converts
FROM split
