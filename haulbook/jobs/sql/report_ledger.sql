SELECT report_id, coalesce(status, 'no_trips') AS status, n_trips, n_vehicles, mpal, stops
FROM (SELECT DISTINCT 'plain' AS source, report_id FROM statement_lines)
LEFT JOIN report_figures USING (source, report_id)
