-- uses: brand_scorecard
SELECT portfolio_id, CAST(row_number() OVER (
           PARTITION BY portfolio_id
           ORDER BY round(df_err_share, 13) DESC NULLS LAST, brand NULLS LAST
       ) AS INTEGER) AS rank,
       brand, fva, df_err_share
FROM brand_scorecard
WHERE round(fva, 9) < -0.009
QUALIFY rank <= 5
