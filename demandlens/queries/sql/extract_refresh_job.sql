-- uses: clean_extracts, demand_extract
SELECT * FROM clean_extracts kept
WHERE dataset NOT IN (SELECT dataset FROM extract_specs)
   OR (month <= DATE '2024-07-01' AND NOT EXISTS (
           SELECT 1 FROM demand_extract fresh
           WHERE fresh.dataset = kept.dataset AND fresh.month = kept.month))
UNION ALL
SELECT * FROM demand_extract
