-- uses: fidelity_items, error_increase_items, forecast_fidelity
WITH least_stable AS (
    SELECT portfolio_id, item
    FROM forecast_fidelity
    GROUP BY portfolio_id, item
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY sum(fidelity) DESC, item) <= 10
), headings AS (
    SELECT DISTINCT portfolio_id, month
    FROM forecast_fidelity SEMI JOIN least_stable USING (portfolio_id, item)
), cells AS (
    SELECT portfolio_id, 'fidelity_items' AS list_name, rank, item, level7, month,
           [m0, m1, m2, m3, m4, m5, m6][date_diff('month', DATE '2024-08-01', month)] AS quantity
    FROM fidelity_items JOIN headings USING (portfolio_id)
    UNION ALL
    SELECT portfolio_id, 'error_increase_items', rank, item, level7,
           unnest([DATE '2024-07-01', DATE '2024-08-01']), unnest([prior_abs_err, last_abs_err])
    FROM error_increase_items
)
SELECT portfolio_id, list_name, rank, item, level7, CAST(row_number() OVER (
           PARTITION BY portfolio_id, list_name, rank ORDER BY month
       ) AS INTEGER) AS column_no,
       CAST(month AS VARCHAR) AS heading, quantity
FROM cells
