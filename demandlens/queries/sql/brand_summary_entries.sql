-- uses: growth_shift_brands, negative_fva_brands, error_contributor_brands
-- uses: over_forecast_brands, under_forecast_brands
SELECT portfolio_id, 'growth_shift_brands' AS list_name, rank, brand FROM growth_shift_brands
UNION SELECT portfolio_id, 'negative_fva_brands', rank, brand FROM negative_fva_brands
UNION SELECT portfolio_id, 'error_contributor_brands', rank, brand FROM error_contributor_brands
UNION SELECT portfolio_id, 'over_forecast_brands', rank, brand FROM over_forecast_brands
UNION SELECT portfolio_id, 'under_forecast_brands', rank, brand FROM under_forecast_brands
