SELECT dataset, selling_division, area, group_region, region, country, business_sector,
       business_unit, franchise, product_line, level5, level6, level7, catalog_number,
       CAST(date_trunc('month', sales_date) AS DATE) AS month,
       if(isfinite(uom), uom, NULL) AS uom,
       if(isfinite(asp), asp, NULL) AS asp,
       if(isfinite(actual), actual, NULL) AS actual,
       if(isfinite(actual_value), actual_value, NULL) AS actual_value,
       if(isfinite(l0_df), l0_df, NULL) AS l0_df,
       if(isfinite(l1_df), l1_df, NULL) AS l1_df,
       if(isfinite(l2_df), l2_df, NULL) AS l2_df,
       if(isfinite(l2_stat), l2_stat, NULL) AS l2_stat,
       if(isfinite(fcst_df), fcst_df, NULL) AS fcst_df,
       if(isfinite(fcst_stat), fcst_stat, NULL) AS fcst_stat,
       if(isfinite(fcst_stat_prelim), fcst_stat_prelim, NULL) AS fcst_stat_prelim,
       if(isfinite(fcst_df_value), fcst_df_value, NULL) AS fcst_df_value
FROM demand_extracts
