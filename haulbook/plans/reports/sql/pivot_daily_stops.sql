SELECT report_id, trip_date AS guessed_date, reg_number, date_no AS row_no, vehicle_no AS column_no,
       sum(stops)::BIGINT AS stops
FROM matrix_cells
WHERE source = 'plain'
GROUP BY ALL
