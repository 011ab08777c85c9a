-- uses: brand_year_growth
WITH ranked AS (
    SELECT portfolio_id, brand, CAST(row_number() OVER (
               PARTITION BY portfolio_id ORDER BY round(volume_share, 11) DESC NULLS LAST, brand
           ) AS INTEGER) AS rank
    FROM brand_year_growth
    WHERE calendar_year = 2025 AND brand IS NOT NULL AND round(abs(shift), 9) > 0.09
)
SELECT portfolio_id, rank, brand, calendar_year, volume, growth
FROM ranked JOIN brand_year_growth USING (portfolio_id, brand)
WHERE rank <= 5 AND calendar_year BETWEEN 2023 AND 2025
