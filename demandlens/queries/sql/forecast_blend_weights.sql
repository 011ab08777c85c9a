-- uses: item_cells
WITH fitted AS (
    SELECT dataset, level5,
           sum((actual - l2_stat) * (l2_df - l2_stat)) / sum((l2_df - l2_stat) ** 2) AS w
    FROM item_cells WHERE month <= DATE '2024-08-01' AND l2_df <> l2_stat
    GROUP BY dataset, level5
)
SELECT c.dataset, c.level5, catalog_number, month, fcst_df, fcst_stat,
       CASE WHEN w < 0 THEN 0 WHEN w < 1 THEN w ELSE 1 END AS df_weight,
       df_weight * fcst_df + (1 - df_weight) * fcst_stat AS combined
FROM item_cells c
LEFT JOIN fitted f ON f.dataset = c.dataset AND f.level5 IS NOT DISTINCT FROM c.level5
WHERE month BETWEEN DATE '2024-09-01' AND DATE '2025-09-01'
