-- uses: portfolio_base
WITH years AS (
    SELECT portfolio_id, brand, CAST(year(month) AS INTEGER) AS calendar_year,
           sum(blended) AS volume
    FROM portfolio_base GROUP BY ALL
), grown AS (
    SELECT *, (volume - lag(volume) OVER earlier) / nullif(lag(volume) OVER earlier, 0) AS growth
    FROM years
    WINDOW earlier AS (PARTITION BY portfolio_id, brand ORDER BY calendar_year)
)
SELECT *,
       growth - lag(growth) OVER (PARTITION BY portfolio_id, brand ORDER BY calendar_year) AS shift,
       100 * volume / nullif(sum(volume) OVER (PARTITION BY portfolio_id), 0) AS volume_share
FROM grown
