SELECT report_id, line_no, nullif(line, '') AS line FROM explode_page_lines
