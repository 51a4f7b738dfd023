SELECT report_id, date_text, reg_number, text_no AS row_no, vehicle_no AS column_no, mpal
FROM matrix_cells
WHERE source = 'plain'
