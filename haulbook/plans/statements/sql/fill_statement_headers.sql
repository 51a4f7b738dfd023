SELECT report_id, line_no,
       CASE WHEN sets_vehicle IS NOT NULL THEN 'vehicle'
            WHEN sets_date IS NOT NULL THEN 'date'
            WHEN tokens IS NOT NULL THEN 'totals'
            ELSE 'other' END AS kind,
       reg_number, date_text, tokens[1] AS mpal_text, tokens[6] AS stops_text
FROM filled_lines
WHERE source = 'plain'
