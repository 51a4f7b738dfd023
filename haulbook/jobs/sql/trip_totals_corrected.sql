SELECT report_id, line_no, plate, trip_date, mpal::DOUBLE AS mpal, stops
FROM corrected_trips
WHERE layout = 'plain'
