-- uses: brand_contribution
SELECT portfolio_id, rank, brand, measure, share
FROM (
    SELECT *, CAST(row_number() OVER (
               PARTITION BY portfolio_id ORDER BY round(df_err_share, 13), brand NULLS LAST
           ) AS INTEGER) AS rank
    FROM brand_contribution
    WHERE round(contribution_ratio, 9) > 1 OR (order_share = 0 AND df_err_share > 0)
) UNPIVOT (share FOR measure IN (df_err_share, order_share))
WHERE rank <= 5
