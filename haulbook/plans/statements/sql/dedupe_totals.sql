SELECT * FROM drop_incomplete QUALIFY line_no = min(line_no) OVER (PARTITION BY report_id, tokens)
