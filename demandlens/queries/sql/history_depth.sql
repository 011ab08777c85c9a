-- uses: portfolio_scope
SELECT portfolio_id, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month) AS months_present, if(min(month) = DATE '2021-01-01', 3, 2) AS depth
FROM portfolio_scope
GROUP BY portfolio_id
