-- uses: clean_extracts
SELECT *,
       CAST(year(month) AS INTEGER) AS calendar_year,
       strftime(month, '%b-%y') AS month_label,
       CAST(date_diff('month', DATE '2024-09-01', month) AS INTEGER) AS month_offset
FROM clean_extracts
