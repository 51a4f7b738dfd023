SELECT report_id, reg_number, date_text, n_records FROM daily_totals
