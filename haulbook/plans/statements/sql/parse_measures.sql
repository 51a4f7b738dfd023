SELECT report_id, line_no, mpal::DOUBLE AS mpal, stops FROM plain_marker_lines WHERE tokens IS NOT NULL
