SELECT upload_id,
       CASE WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN upload_id NOT IN (SELECT upload_id FROM one_column_records) THEN 'unreadable'
            ELSE coalesce(figures.status, 'no_trips') END AS status,
       CASE WHEN figures.status = 'ok' THEN report_name || '_processed' END AS output_name,
       n_trips, n_vehicles, mpal, stops
FROM admit_report_files
LEFT JOIN report_figures AS figures ON source = 'upload' AND report_id = upload_id
