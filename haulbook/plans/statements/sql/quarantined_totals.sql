SELECT report_id, line_no, plate, date_text,
       nullif(array_to_string(totals.tokens, ' '), '') AS tokens,
       CASE WHEN len(totals.tokens) < 6 THEN 'short'
            WHEN plate IS NULL THEN 'no_vehicle'
            WHEN date_text IS NULL THEN 'no_date'
            WHEN mpal IS NULL OR stops IS NULL THEN 'bad_number'
            WHEN trip_date IS NULL THEN 'bad_date' END AS reason
FROM corrected_totals AS totals
WHERE layout = 'plain' AND reason IS NOT NULL
