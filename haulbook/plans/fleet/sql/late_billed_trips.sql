SELECT carrier, month, date_trunc('month', trip_date)::DATE AS trip_month,
       date_diff('month', trip_date, month)::INT AS months_late,
       count(*) AS n_trips, sum(mpal)::DOUBLE AS mpal, sum(stops)::BIGINT AS stops
FROM exact_trip_history
WHERE trip_date NOT BETWEEN month AND last_day(month)
GROUP BY ALL
