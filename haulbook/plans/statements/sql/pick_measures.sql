SELECT report_id, line_no, tokens[1] AS mpal_text, tokens[6] AS stops_text
FROM plain_marker_lines
WHERE tokens IS NOT NULL
