-- uses: valid_subscriptions
WITH listed AS (
    SELECT portfolio_id, dataset, 'location' AS side, location_level AS level,
           unnest(location_values) AS listed_value
    FROM valid_subscriptions
    UNION ALL
    SELECT portfolio_id, dataset, 'product', product_level, unnest(product_values)
    FROM valid_subscriptions
), known AS (
    SELECT DISTINCT dataset, level, spelling
    FROM demand_extracts UNPIVOT (spelling FOR level IN (
        selling_division, area, group_region, region, country, business_sector, business_unit,
        franchise, product_line, level5, level6, level7, catalog_number))
)
SELECT portfolio_id, side, listed_value, min(spelling) AS suggestion
FROM listed l
LEFT JOIN known k ON k.dataset = l.dataset AND k.level = l.level
                 AND lower(trim(spelling, ' ')) = lower(trim(listed_value, ' '))
GROUP BY portfolio_id, side, listed_value
HAVING count(*) FILTER (spelling = listed_value) = 0
