-- uses: checked_csv_lines
SELECT file_name, line_no, line_text, reason FROM checked_csv_lines WHERE reason IS NOT NULL
