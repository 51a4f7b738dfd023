WITH context AS (
    SELECT report_id, line_no, reg_number, date_text,
           lead(if(starts_with(line, 'Razem'), line, NULL) IGNORE NULLS)
               OVER (PARTITION BY report_id ORDER BY line_no) AS totals_line
    FROM filled_lines
    WHERE source = 'pdf'
)
SELECT report_id, page_no, pos, nr, stop_kod, reg_number, date_text, totals_line
FROM extract_delivery_details
JOIN explode_page_lines USING (report_id, page_no, pos)
JOIN context USING (report_id, line_no)
