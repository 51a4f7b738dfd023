-- Every value on the five sheets, in both layouts, before any calendar is applied.
SELECT source, report_id, 'mpal_stop' AS sheet, reg_number, '' AS day_text, 'mpal' AS item,
       sum(mpal)::DOUBLE AS value, NULL::VARCHAR AS color
FROM checked_trips WHERE status = 'ok' GROUP BY ALL
UNION ALL
SELECT source, report_id, 'mpal_stop', reg_number, '', 'stops', sum(stops)::DOUBLE, NULL
FROM checked_trips WHERE status = 'ok' GROUP BY ALL
UNION ALL
SELECT source, report_id, 'mpal-perday', reg_number, date_text,
       'mpal_' || row_number() OVER (PARTITION BY source, report_id, reg_number, date_text ORDER BY line_no),
       mpal::DOUBLE, NULL
FROM checked_trips WHERE status = 'ok'
UNION ALL
SELECT source, report_id, 'mpal', reg_number, date_text, '', mpal, NULL FROM matrix_cells
UNION ALL
SELECT source, report_id, 'stops', reg_number, trip_date::VARCHAR, '', sum(stops)::DOUBLE, NULL
FROM matrix_cells GROUP BY ALL
UNION ALL
SELECT source, report_id, 'del_rec', reg_number, date_text, '', n_records, color FROM matrix_cells
