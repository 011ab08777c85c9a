-- uses: item_month_metrics
WITH risen AS (
    SELECT portfolio_id, item
    FROM item_month_metrics
    WHERE month = DATE '2024-08-01' AND round(blended, 9) > 50 AND round(df_err_delta, 9) > 0
    QUALIFY row_number() OVER (
        PARTITION BY portfolio_id ORDER BY round(df_err_delta, 9) DESC, item
    ) <= 10
), recent AS (
    SELECT portfolio_id, item, last(brand ORDER BY month) AS brand,
           last(level7 ORDER BY month) AS level7,
           max(df_abs_err) FILTER (month = DATE '2024-07-01') AS prior_abs_err,
           max(df_abs_err) FILTER (month = DATE '2024-08-01') AS last_abs_err
    FROM item_month_metrics
    WHERE month IN (DATE '2024-07-01', DATE '2024-08-01')
    GROUP BY portfolio_id, item
), chosen AS (
    SELECT *, false AS is_fallback FROM recent SEMI JOIN risen USING (portfolio_id, item)
    UNION ALL
    SELECT *, true FROM recent ANTI JOIN risen USING (portfolio_id)
)
SELECT portfolio_id, CAST(row_number() OVER (
           PARTITION BY portfolio_id ORDER BY round(last_abs_err, 9) DESC NULLS LAST, item
       ) AS INTEGER) AS rank,
       item, brand, level7, prior_abs_err, last_abs_err, is_fallback
FROM chosen
QUALIFY rank <= 3 OR count(*) OVER (PARTITION BY portfolio_id) <= 10
