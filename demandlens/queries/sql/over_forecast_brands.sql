-- uses: brand_scorecard
SELECT portfolio_id, CAST(row_number() OVER (
           PARTITION BY portfolio_id
           ORDER BY round(df_err_share, 13) DESC NULLS LAST, brand NULLS LAST
       ) AS INTEGER) AS rank,
       brand, bias, df_err_share
FROM brand_scorecard
WHERE round(bias, 9) <= -0.1 OR (actual = 0 AND l2_df > 0)
QUALIFY rank <= 5
