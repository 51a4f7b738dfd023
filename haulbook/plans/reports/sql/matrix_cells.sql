-- Each good report's vehicles crossed with its date texts, in both layouts.
WITH trips AS (SELECT * FROM checked_trips WHERE status = 'ok' AND source IN ('plain', 'wide')),
sums AS (
    SELECT source, report_id, reg_number, date_text, trip_date,
           coalesce(sum(mpal), 0)::DOUBLE AS mpal, coalesce(sum(stops), 0)::BIGINT AS stops,
           count(line_no) AS n_records
    FROM (SELECT DISTINCT source, report_id, reg_number FROM trips)
    JOIN (SELECT DISTINCT source, report_id, date_text, trip_date FROM trips) USING (source, report_id)
    LEFT JOIN trips USING (source, report_id, reg_number, date_text, trip_date)
    GROUP BY ALL
)
SELECT *,
       ['orange', 'red', 'green', 'blue'][least(n_records, 3) + 1] AS color,
       dense_rank() OVER (PARTITION BY source, report_id ORDER BY reg_number) AS vehicle_no,
       dense_rank() OVER (PARTITION BY source, report_id ORDER BY date_text) AS text_no,
       dense_rank() OVER (PARTITION BY source, report_id ORDER BY trip_date) AS date_no
FROM sums
