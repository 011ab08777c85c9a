-- uses: portfolio_scope
SELECT portfolio_id, item,
       CAST(row_number() OVER (
           PARTITION BY portfolio_id ORDER BY round(volume, 9) DESC, item
       ) AS INTEGER) AS rank,
       volume
FROM (
    SELECT portfolio_id, item,
           coalesce(sum(if(month <= DATE '2024-08-01', actual, fcst_df)), 0) AS volume
    FROM portfolio_scope
    WHERE item IS NOT NULL AND month BETWEEN DATE '2023-09-01' AND DATE '2025-09-01'
    GROUP BY ALL
)
QUALIFY rank <= 900
