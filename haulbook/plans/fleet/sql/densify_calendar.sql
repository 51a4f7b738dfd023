WITH days AS (
    SELECT *, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS trip_date
    FROM (SELECT DISTINCT carrier, plate, month FROM exact_trip_history)
)
SELECT carrier, plate, trip_date AS calendar_date, month, count(line_no) AS n_trips,
       coalesce(sum(mpal), 0)::DOUBLE AS mpal, coalesce(sum(stops), 0)::BIGINT AS stops
FROM days LEFT JOIN exact_trip_history USING (carrier, plate, month, trip_date)
GROUP BY ALL
