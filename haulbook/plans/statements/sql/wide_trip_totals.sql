SELECT report_id, line_no, reg_number, date_text, trip_date, mpal::DOUBLE AS mpal, stops
FROM checked_trips
WHERE source = 'wide' AND status = 'ok'
