SELECT ['carrier_month', 'carrier', 'month', 'total'][grouping(carrier, month) + 1] AS level, carrier, month,
       count(DISTINCT plate) AS n_vehicles, count(*) AS n_trips,
       sum(mpal)::DOUBLE AS mpal, sum(stops)::BIGINT AS stops
FROM exact_trip_history
GROUP BY CUBE (carrier, month)
HAVING count(*) > 0
