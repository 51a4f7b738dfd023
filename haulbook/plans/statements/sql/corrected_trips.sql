-- The trips of both layouts under the corrected reading, with exact figures.
SELECT *
FROM corrected_totals
WHERE plate IS NOT NULL AND trip_date IS NOT NULL AND mpal IS NOT NULL AND stops IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY layout, report_id, plate, trip_date, tokens)
