-- uses: brand_year_growth, history_depth
WITH ranked AS (
    SELECT portfolio_id, brand, CAST(row_number() OVER (
               PARTITION BY portfolio_id ORDER BY round(abs(shift), 9) DESC, brand
           ) AS INTEGER) AS rank
    FROM brand_year_growth
    WHERE calendar_year = 2025 AND brand IS NOT NULL AND shift IS NOT NULL
      AND round(volume, 9) > 300
    QUALIFY rank <= 10
), measures AS (
    SELECT * FROM brand_year_growth UNPIVOT INCLUDE NULLS (x FOR measure IN (volume, growth))
)
SELECT portfolio_id, rank, brand, measure,
       max(x) FILTER (calendar_year = 2022 AND depth = 3) AS y2022,
       max(x) FILTER (calendar_year = 2023) AS y2023,
       max(x) FILTER (calendar_year = 2024) AS y2024,
       max(x) FILTER (calendar_year = 2025) AS y2025
FROM ranked JOIN measures USING (portfolio_id, brand) JOIN history_depth USING (portfolio_id)
GROUP BY ALL
