-- uses: checked_csv_lines
SELECT file_name, f[1] AS selling_division, f[2] AS area, f[3] AS group_region, f[4] AS region,
       f[5] AS country, f[6] AS business_sector, f[7] AS business_unit, f[8] AS franchise,
       f[9] AS product_line, f[10] AS level5, f[11] AS level6, f[12] AS level7,
       f[13] AS catalog_number, CAST(date_trunc('month', TRY_CAST(f[14] AS DATE)) AS DATE) AS month,
       n[1] AS uom, n[2] AS asp, n[3] AS actual, n[4] AS actual_value, n[5] AS l0_df,
       n[6] AS l1_df, n[7] AS l2_df, n[8] AS l2_stat, n[9] AS fcst_df, n[10] AS fcst_stat,
       n[11] AS fcst_stat_prelim, n[12] AS fcst_df_value
FROM (
    SELECT *, [TRY_CAST(nullif(x, 'NaN') AS DOUBLE) FOR x IN f[15:26]] AS n
    FROM checked_csv_lines
    WHERE reason IS NULL
)
