SELECT report_id, line_no, stripped AS text FROM plain_marker_lines
