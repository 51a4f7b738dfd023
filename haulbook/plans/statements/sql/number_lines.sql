SELECT report_id, line_no, row_number() OVER (PARTITION BY report_id ORDER BY line_no) - 1 AS record_no
FROM statement_lines
WHERE line IS NOT NULL
