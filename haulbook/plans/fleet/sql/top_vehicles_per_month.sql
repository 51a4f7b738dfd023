SELECT month,
       (row_number() OVER (PARTITION BY month ORDER BY sum(trip.mpal) DESC, sum(trip.stops) DESC, plate))::INT
           AS place,
       plate, sum(trip.mpal)::DOUBLE AS mpal, sum(trip.stops)::BIGINT AS stops,
       sum(trip.mpal)::DOUBLE / nullif(sum(sum(trip.mpal)) OVER (PARTITION BY month), 0)::DOUBLE AS share
FROM exact_trip_history AS trip
GROUP BY month, plate
QUALIFY place <= 10
