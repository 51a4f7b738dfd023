SELECT report_id, page_no, pos,
       [run FOR run IN regexp_extract_all(line, '[0-9]+') IF length(run) = 15][1] AS nr, line
FROM explode_page_lines
ANTI JOIN (SELECT report_id, page_no, pos FROM extract_delivery_details) USING (report_id, page_no, pos)
WHERE nr IS NOT NULL
