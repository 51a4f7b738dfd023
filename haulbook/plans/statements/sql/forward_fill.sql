SELECT report_id, line_no, line, reg_number, date_text FROM plain_marker_lines
