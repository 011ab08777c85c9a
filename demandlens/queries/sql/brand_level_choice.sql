-- uses: portfolio_scope
WITH scopes AS (
    SELECT portfolio_id, count(*) AS row_count,
           count(DISTINCT level5) + CAST(bool_or(level5 IS NULL) AS BIGINT) AS level5_count
    FROM portfolio_scope GROUP BY portfolio_id
), within_override AS (
    SELECT portfolio_id, count(*) AS row_count
    FROM portfolio_scope SEMI JOIN brand_overrides USING (country, business_unit)
    GROUP BY portfolio_id, country, business_unit
)
SELECT s.portfolio_id, level5_count, o.portfolio_id IS NOT NULL AS overridden,
       if(level5_count < 10 OR overridden, 'level6', 'level5') AS brand_level
FROM scopes s
LEFT JOIN within_override o ON o.portfolio_id = s.portfolio_id AND o.row_count = s.row_count
