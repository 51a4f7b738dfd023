SELECT * FROM one_column_records WHERE line_no >= 0
