SELECT report_id, reg_number, date_text, mpal, stops, n_records FROM matrix_cells WHERE source = 'plain'
