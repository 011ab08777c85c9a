-- uses: scoped_rows
WITH sized AS (
    SELECT portfolio_id, row_id, count(*) OVER (PARTITION BY portfolio_id) AS size FROM scoped_rows
)
SELECT a.portfolio_id AS portfolio_a, b.portfolio_id AS portfolio_b, a.size AS rows_a,
       b.size AS rows_b, count(*) AS shared_rows,
       CASE WHEN count(*) = a.size AND count(*) = b.size THEN 'same'
            WHEN count(*) = a.size THEN 'a_within_b'
            WHEN count(*) = b.size THEN 'b_within_a'
            ELSE 'partial' END AS relation
FROM sized a JOIN sized b ON a.row_id = b.row_id AND a.portfolio_id < b.portfolio_id
GROUP BY a.portfolio_id, b.portfolio_id, a.size, b.size
