-- The status of every report with trips, in any source, and its figures if it is ok.
SELECT source, report_id, status,
       if(status = 'ok', count(*), NULL) AS n_trips,
       if(status = 'ok', count(DISTINCT reg_number), NULL) AS n_vehicles,
       if(status = 'ok', sum(mpal), NULL)::DOUBLE AS mpal,
       if(status = 'ok', sum(stops), NULL)::BIGINT AS stops
FROM checked_trips
GROUP BY source, report_id, status
