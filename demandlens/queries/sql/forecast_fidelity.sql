-- uses: portfolio_base
SELECT portfolio_id, item, level7, month,
       CAST(sum(floor(round(abs(l1_df - l0_df), 9))) AS BIGINT) AS fidelity
FROM portfolio_base
WHERE item IS NOT NULL AND month BETWEEN DATE '2024-09-01' AND DATE '2025-03-01'
GROUP BY ALL
