-- uses: reviewed_extracts, valid_subscriptions
WITH by_level AS (
    SELECT *,
           unnest(['business_sector', 'business_unit', 'franchise', 'product_line', 'level5',
                   'level6', 'level7', 'catalog_number']) AS product_level,
           unnest([business_sector, business_unit, franchise, product_line, level5, level6, level7,
                   catalog_number]) AS product
    FROM reviewed_extracts
), listed AS (
    SELECT *, unnest(list_distinct(product_values)) AS product FROM valid_subscriptions
)
SELECT s.portfolio_id,
       CASE s.item_level
           WHEN 'business_sector' THEN business_sector WHEN 'business_unit' THEN business_unit
           WHEN 'franchise' THEN franchise WHEN 'product_line' THEN product_line
           WHEN 'level5' THEN level5 WHEN 'level6' THEN level6 WHEN 'level7' THEN level7
           WHEN 'catalog_number' THEN catalog_number
       END AS item,
       if(s.converts, e.uom, 1) AS factor, e.* EXCLUDE (product_level, product)
FROM by_level e
JOIN listed s USING (dataset, product_level, product)
WHERE list_contains(s.location_values, CASE s.location_level
    WHEN 'selling_division' THEN selling_division WHEN 'area' THEN area
    WHEN 'group_region' THEN group_region WHEN 'region' THEN region WHEN 'country' THEN country
END)
