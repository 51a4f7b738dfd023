SELECT plate, trip_date, count(DISTINCT report_id) AS n_reports, count(DISTINCT carrier) AS n_carriers,
       count(*) AS n_trips, sum(mpal)::DOUBLE AS mpal,
       min(report_id) AS first_report_id, max(report_id) AS last_report_id
FROM exact_trip_history
GROUP BY ALL
HAVING n_reports >= 2
