-- uses: brand_month_accuracy
SELECT *,
       actual_3m / nullif(sum(actual_3m) OVER portfolio, 0) AS order_share,
       df_abs_err_3m / nullif(sum(df_abs_err_3m) OVER portfolio, 0) AS df_err_share,
       df_err_share / nullif(order_share, 0) AS contribution_ratio
FROM (
    SELECT portfolio_id, brand, sum(actual) AS actual_3m, sum(df_abs_err) AS df_abs_err_3m
    FROM brand_month_accuracy
    WHERE month BETWEEN DATE '2024-06-01' AND DATE '2024-08-01'
    GROUP BY ALL
)
WINDOW portfolio AS (PARTITION BY portfolio_id)
