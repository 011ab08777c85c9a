-- uses: growth_outliers
SELECT g.* EXCLUDE (measure),
       {'y2022': v.y2022, 'y2023': v.y2023, 'y2024': v.y2024, 'y2025': v.y2025} AS child
FROM growth_outliers g
JOIN growth_outliers v ON v.portfolio_id = g.portfolio_id AND v.brand = g.brand
WHERE g.measure = 'growth' AND v.measure = 'volume'
