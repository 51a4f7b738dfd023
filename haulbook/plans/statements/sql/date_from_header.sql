SELECT report_id, line_no, sets_date AS date_text FROM plain_marker_lines
