SELECT report_id, reg_number, date_text, vehicle_no AS row_no, text_no AS column_no, n_records
FROM matrix_cells
WHERE source = 'plain'
