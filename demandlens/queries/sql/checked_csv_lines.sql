WITH split AS (
    SELECT *, [
        nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '')
        FOR piece IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] AS f
    FROM extract_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT *, CASE
    WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN 'bad_quoting'
    WHEN len(f) <> 26 THEN 'wrong_field_count'
    WHEN NOT coalesce(strftime(TRY_CAST(f[14] AS DATE), '%Y-%m-%d') = f[14], false)
        OR f[14] LIKE '0000%' THEN 'bad_date'
    WHEN len([x FOR x IN f[15:26] IF NOT regexp_full_match(x, 'NaN|-?\d+(\.\d+)?')]) > 0
        THEN 'bad_number'
    END AS reason
FROM split
