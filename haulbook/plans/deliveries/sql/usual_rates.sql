-- The most frequent rate of each origin, zone and month.
SELECT start_kod, stref, month, staw AS usual, count(*) AS n_usual,
       sum(count(*)) OVER (PARTITION BY start_kod, stref, month) AS n_rows
FROM exact_delivery_history
WHERE stref IS NOT NULL AND staw IS NOT NULL
GROUP BY start_kod, stref, month, staw
QUALIFY row_number() OVER (PARTITION BY start_kod, stref, month ORDER BY count(*) DESC, staw) = 1
