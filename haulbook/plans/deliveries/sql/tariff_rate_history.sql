WITH starts AS (
    SELECT start_kod, stref, month, usual
    FROM usual_rates
    QUALIFY usual IS DISTINCT FROM lag(usual) OVER (PARTITION BY start_kod, stref ORDER BY month)
),
periods AS (
    SELECT start_kod, stref, month AS valid_from,
           lead(month) OVER (PARTITION BY start_kod, stref ORDER BY month) AS valid_to, usual::DOUBLE AS staw
    FROM starts
)
SELECT start_kod, stref, valid_from, valid_to, staw, sum(n_rows)::BIGINT AS n_deliveries
FROM periods JOIN usual_rates USING (start_kod, stref)
WHERE month >= valid_from AND (valid_to IS NULL OR month < valid_to)
GROUP BY ALL
