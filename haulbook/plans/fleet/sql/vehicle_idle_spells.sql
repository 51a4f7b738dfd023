SELECT plate, lag(trip_date) OVER (PARTITION BY plate ORDER BY trip_date) + 1 AS idle_from,
       trip_date - 1 AS idle_to, (idle_to - idle_from + 1)::INT AS idle_days
FROM plate_days
QUALIFY idle_days >= 7
