-- uses: item_month_accuracy
SELECT portfolio_id, item, month, brand, metric, metric_value
FROM item_month_accuracy UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (
    df_abs_err, stat_abs_err, df_acc, stat_acc, bias, fva, forecast_change))
