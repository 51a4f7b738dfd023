SELECT report_id, line_no, line FROM plain_marker_lines
