-- uses: clean_extracts
SELECT row_number() OVER (ORDER BY e) AS row_id, e.* FROM clean_extracts e
