SELECT report_id, line_no, reg_number, date_text, mpal::DOUBLE AS mpal, stops FROM plain_trips
