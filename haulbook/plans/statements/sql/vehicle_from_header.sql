SELECT report_id, line_no, sets_vehicle AS reg_number FROM plain_marker_lines
