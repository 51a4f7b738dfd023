WITH vehicles AS (
    SELECT carrier, plate, month, count(*) - count(amount) AS n_unpriced, coalesce(sum(amount), 0) AS earned,
           sum(mpal) FILTER (amount IS NOT NULL) AS mpal, sum(stops) FILTER (amount IS NOT NULL) AS stops
    FROM exact_trip_history
    GROUP BY ALL
)
SELECT carrier, plate, month, n_unpriced, earned::DOUBLE AS amount,
       amount / nullif(mpal, 0)::DOUBLE AS per_mpal,
       amount / nullif(stops, 0)::DOUBLE AS per_stop,
       amount / nullif(sum(earned) OVER (PARTITION BY carrier, month), 0)::DOUBLE AS carrier_share
FROM vehicles
