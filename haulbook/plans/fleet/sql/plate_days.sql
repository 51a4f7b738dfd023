-- Each plate's exact sums per working day, over all carriers and months.
SELECT plate, trip_date, sum(mpal)::DECIMAL(28, 9) AS mpal, sum(stops) AS stops
FROM exact_trip_history
GROUP BY ALL
