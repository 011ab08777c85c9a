-- uses: reviewed_extracts, scoped_rows
SELECT dataset, franchise, country, count(*) AS row_count,
       count(*) FILTER (NOT covered) AS uncovered_rows, coalesce(sum(actual), 0) AS actual,
       coalesce(sum(actual) FILTER (NOT covered), 0) AS uncovered_actual
FROM (SELECT *, row_id IN (SELECT row_id FROM scoped_rows) AS covered FROM reviewed_extracts)
WHERE month BETWEEN DATE '2023-09-01' AND DATE '2024-08-01'
GROUP BY ALL
