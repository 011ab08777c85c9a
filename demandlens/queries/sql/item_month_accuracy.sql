-- uses: scored_base
SELECT *, actual - l2_df AS bias, actual - l2_stat AS stat_err,
       CASE WHEN actual <> 0 THEN greatest(1 - df_abs_err / actual, 0)
            WHEN df_abs_err > 0 THEN 0 END AS df_acc,
       CASE WHEN actual <> 0 THEN greatest(1 - stat_abs_err / actual, 0)
            WHEN stat_abs_err > 0 THEN 0 END AS stat_acc,
       df_acc - stat_acc AS fva, abs(l2_df - fcst_df) AS forecast_change
FROM (
    SELECT portfolio_id, item, month,
           if(count(DISTINCT [franchise]) = 1, min(franchise), NULL) AS franchise,
           if(count(DISTINCT [level7]) = 1, min(level7), NULL) AS level7,
           if(count(DISTINCT [brand]) = 1, min(brand), NULL) AS brand,
           sum(actual) AS actual, sum(l0_df) AS l0_df, sum(l1_df) AS l1_df, sum(l2_df) AS l2_df,
           sum(l2_stat) AS l2_stat, sum(fcst_df) AS fcst_df, sum(fcst_stat) AS fcst_stat,
           sum(fcst_stat_prelim) AS fcst_stat_prelim, sum(fcst_df_value) AS fcst_df_value,
           sum(blended) AS blended, sum(df_abs_err) AS df_abs_err,
           sum(stat_abs_err) AS stat_abs_err
    FROM scored_base
    GROUP BY portfolio_id, item, month
)
