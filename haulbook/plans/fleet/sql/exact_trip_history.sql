-- The corrected trips of the current monthly files, with exact figures.
SELECT report_id, layout, line_no, carrier, month, plate, trip_date, mpal, stops, amount
FROM corrected_trips JOIN list_report_files USING (report_id)
WHERE month IS NOT NULL
