WITH named AS (
    SELECT *, stem || '_processed.xlsx' AS workbook_name,
           if(status = 'ok' AND length(workbook_name) > 255, 'bad_name', status) AS verdict
    FROM process_uploads JOIN portable_names USING (upload_id)
)
SELECT upload_id, named.verdict AS status,
       good.workbook_name, good.n_vehicles, good.n_trips, good.mpal, good.stops
FROM named LEFT JOIN (SELECT * FROM named WHERE verdict = 'ok') AS good USING (upload_id)
