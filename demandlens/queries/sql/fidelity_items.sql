-- uses: forecast_fidelity
WITH chosen AS (
    SELECT portfolio_id, item
    FROM forecast_fidelity
    GROUP BY portfolio_id, item
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY sum(fidelity) DESC, item) <= 10
)
SELECT portfolio_id, CAST(row_number() OVER (
           PARTITION BY portfolio_id ORDER BY sum(fidelity) DESC, item, level7 NULLS LAST
       ) AS INTEGER) AS rank,
       item, level7,
       max(fidelity) FILTER (month = DATE '2024-09-01') AS m0,
       max(fidelity) FILTER (month = DATE '2024-10-01') AS m1,
       max(fidelity) FILTER (month = DATE '2024-11-01') AS m2,
       max(fidelity) FILTER (month = DATE '2024-12-01') AS m3,
       max(fidelity) FILTER (month = DATE '2025-01-01') AS m4,
       max(fidelity) FILTER (month = DATE '2025-02-01') AS m5,
       max(fidelity) FILTER (month = DATE '2025-03-01') AS m6
FROM forecast_fidelity SEMI JOIN chosen USING (portfolio_id, item)
GROUP BY portfolio_id, item, level7
HAVING sum(fidelity) > 70
