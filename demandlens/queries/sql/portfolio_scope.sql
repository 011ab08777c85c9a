-- uses: scoped_rows
SELECT portfolio_id, country, business_unit, franchise, level5, level6, level7, item, month,
       actual * factor AS actual, l0_df * factor AS l0_df, l1_df * factor AS l1_df,
       l2_df * factor AS l2_df, l2_stat * factor AS l2_stat, fcst_df * factor AS fcst_df,
       fcst_stat * factor AS fcst_stat, fcst_stat_prelim * factor AS fcst_stat_prelim,
       fcst_df_value
FROM scoped_rows
