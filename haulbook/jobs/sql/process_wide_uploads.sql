WITH wide AS (
    SELECT DISTINCT upload_id
    FROM report_uploads
    WHERE ends_with(file_name, '.csv') AND regexp_matches(
        regexp_replace(content, '^\x{FEFF}', '') || chr(10),
        '^(("[ \t]*"|[ \t]*)[\r\n])*(("([^"]|"")*"|[^",\r\n][^,\r\n]*|),){14}'
        || '("([^"]|"")*"|[^",\r\n][^,\r\n]*|)[\r\n]')
),
readable AS (SELECT upload_id FROM upload_fields GROUP BY ALL HAVING max(len(fields)) = 15),
september AS (
    SELECT report_id AS upload_id,
           sum(if(trip_date BETWEEN '2024-09-01' AND '2024-09-30', stops, 0))::BIGINT AS calendar_stops
    FROM checked_trips
    WHERE source = 'wide_upload'
    GROUP BY ALL
),
named AS (
    SELECT *, stem || '.xlsx' AS workbook_name,
           CASE WHEN upload_id NOT IN (SELECT upload_id FROM readable) THEN 'unreadable'
                WHEN status = 'ok' AND length(workbook_name) > 255 THEN 'bad_name'
                ELSE coalesce(status, 'no_trips') END AS verdict
    FROM wide JOIN portable_names USING (upload_id) LEFT JOIN september USING (upload_id)
    LEFT JOIN report_figures ON source = 'wide_upload' AND report_id = upload_id
)
SELECT upload_id, named.verdict AS status, good.workbook_name, good.n_vehicles, good.n_trips,
       good.mpal, good.stops, good.calendar_stops
FROM named LEFT JOIN (SELECT * FROM named WHERE verdict = 'ok') AS good USING (upload_id)
