SELECT report_id, reg_number, date_text, n_records, color, 'background-color: ' || color AS style
FROM matrix_cells
WHERE source = 'plain'
