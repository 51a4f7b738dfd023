SELECT report_id, page_no, pos, delivery.* EXCLUDE (source, report_id, line_no)
FROM delivery_lines AS delivery JOIN explode_page_lines USING (report_id, line_no)
WHERE source = 'pdf'
