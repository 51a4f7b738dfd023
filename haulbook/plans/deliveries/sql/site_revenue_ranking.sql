WITH sites AS (
    SELECT stop_kod, miejsce, count(*) AS n_deliveries, coalesce(sum(kwota), 0) AS charges
    FROM exact_delivery_history
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER by_charges AS place, sum(charges) OVER by_charges AS running,
           sum(charges) OVER () AS everything
    FROM sites
    WINDOW by_charges AS (ORDER BY charges DESC, stop_kod, miejsce)
)
SELECT stop_kod, miejsce, n_deliveries, charges::DOUBLE AS kwota, place, running::DOUBLE AS running_kwota,
       CASE WHEN (running - charges) * 100 < everything * 80 THEN 'A'
            WHEN (running - charges) * 100 < everything * 95 THEN 'B'
            ELSE 'C' END AS band
FROM placed
