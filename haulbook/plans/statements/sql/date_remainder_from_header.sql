SELECT report_id, line_no, sets_date AS date_text FROM marked_lines WHERE source = 'wide' AND has_marker
