SELECT report_id, line_no, date_text, trip_date FROM checked_trips WHERE source = 'plain'
