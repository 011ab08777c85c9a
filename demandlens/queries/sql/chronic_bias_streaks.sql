-- uses: clean_history
WITH months AS (
    SELECT portfolio_id, item, month, sum(actual) - sum(l2_df) AS err,
           if(sum(actual) = 0, sign(err), round(err / sum(actual), 9)) AS bias,
           CASE WHEN bias < -0.05 THEN 'over' WHEN bias > 0.05 THEN 'under' END AS direction
    FROM clean_history WHERE item IS NOT NULL
    GROUP BY portfolio_id, item, month
), marked AS (
    SELECT *, lag(direction) OVER earlier = direction
              AND lag(month) OVER earlier + INTERVAL 1 MONTH = month AS continues
    FROM months
    WINDOW earlier AS (PARTITION BY portfolio_id, item ORDER BY month)
), dated AS (
    SELECT *, max(if(continues, NULL, month)) OVER (
               PARTITION BY portfolio_id, item ORDER BY month) AS first_month
    FROM marked
)
SELECT portfolio_id, item, first_month, max(month) AS last_month, direction,
       CAST(count(*) AS INTEGER) AS month_count, sum(err) AS total_err
FROM dated
WHERE direction IS NOT NULL
GROUP BY portfolio_id, item, first_month, direction
HAVING count(*) >= 3
