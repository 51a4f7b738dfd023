SELECT report_id, line_no, reg_number, date_text, array_to_string(totals.tokens, ' ') AS tokens
FROM plain_marker_lines AS totals
WHERE len(totals.tokens) >= 6 AND reg_number IS NOT NULL AND date_text IS NOT NULL
