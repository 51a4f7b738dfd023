SELECT report_id, line_no, nullif(regexp_extract(line, '\d\d-\d\d-\d\d'), '') AS date_token
FROM plain_marker_lines
