SELECT report_id, page_no, pos, reg_number, date_text, mpal::DOUBLE AS mpal, stops
FROM checked_trips JOIN explode_page_lines USING (report_id, line_no)
WHERE source = 'pdf' AND status = 'ok'
