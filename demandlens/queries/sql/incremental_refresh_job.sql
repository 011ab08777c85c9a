WITH earlier AS (
    WITH warehouse_facts AS (
        SELECT * FROM main.warehouse_facts WHERE loaded_at < TIMESTAMP '2024-09-03'
    )
    SELECT * FROM (${demand_extract})
), pulls AS (
    SELECT *, -1 AS side FROM earlier UNION ALL SELECT *, 1 FROM (${demand_extract})
), differences AS (
    SELECT dataset, month, selling_division, area, group_region, region, country, business_sector,
           business_unit, franchise, product_line, level5, level6, level7, catalog_number, uom,
           [round(x, 9) + 0 FOR x IN [asp, actual, actual_value, l0_df, l1_df, l2_df, l2_stat,
                                      fcst_df, fcst_stat, fcst_stat_prelim, fcst_df_value]] AS sums,
           sum(side) <> 0 AS differs, count(*) FILTER (side = 1) AS rows_now,
           sum(actual) FILTER (side = 1) AS orders_now
    FROM pulls
    GROUP BY ALL
)
SELECT dataset, month, bool_or(differs) AS rewritten, CAST(sum(rows_now) AS BIGINT) AS row_count,
       coalesce(sum(orders_now), 0) AS actual
FROM differences
GROUP BY ALL
