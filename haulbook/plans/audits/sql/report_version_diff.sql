WITH pairs AS (
    SELECT report_id AS later,
           lag(report_id) OVER (PARTITION BY carrier, file_name ORDER BY saved_at, report_id) AS earlier
    FROM report_files
    WHERE report_id IN (SELECT report_id FROM daily_totals)
    QUALIFY earlier IS NOT NULL
),
was AS (SELECT * FROM pairs JOIN daily_totals ON report_id = earlier),
now AS (SELECT * FROM pairs JOIN daily_totals ON report_id = later)
SELECT later AS report_id, reg_number, date_text, earlier AS previous_report_id,
       CASE WHEN was.n_records IS NULL THEN 'added'
            WHEN now.n_records IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       was.mpal AS old_mpal, now.mpal AS new_mpal, was.stops AS old_stops, now.stops AS new_stops,
       was.n_records AS old_records, now.n_records AS new_records
FROM was FULL JOIN now USING (later, earlier, reg_number, date_text)
WHERE (was.mpal, was.stops, was.n_records) IS DISTINCT FROM (now.mpal, now.stops, now.n_records)
