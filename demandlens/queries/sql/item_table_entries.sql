-- uses: negative_fva_items, over_forecast_items, under_forecast_items, error_increase_items
-- uses: error_contributor_items, fidelity_items
SELECT portfolio_id, 'negative_fva_items' AS list_name, 'FVA' AS section_name, rank, item,
       false AS is_fallback
FROM negative_fva_items
UNION ALL
SELECT portfolio_id, 'over_forecast_items', 'negBias', rank, item, false FROM over_forecast_items
UNION ALL
SELECT portfolio_id, 'under_forecast_items', 'posBias', rank, item, false FROM under_forecast_items
UNION ALL
SELECT portfolio_id, 'error_increase_items', 'errInc', rank, item, is_fallback
FROM error_increase_items
UNION ALL
SELECT portfolio_id, 'error_contributor_items', 'errCont', rank, item, false
FROM error_contributor_items
UNION ALL
SELECT portfolio_id, 'fidelity_items', 'fidelity', rank, item, false FROM fidelity_items
