WITH postings AS (
    SELECT month, coalesce(kosztow, 'none') AS kosztow, coalesce(konto, 'none') AS konto,
           count(*) AS n_deliveries, count(*) - count(kwota) AS n_unpriced, coalesce(sum(kwota), 0) AS charges
    FROM exact_delivery_history
    GROUP BY ALL
)
SELECT * EXCLUDE (charges), charges::DOUBLE AS kwota,
       (sum(charges) OVER (PARTITION BY kosztow, konto ORDER BY month))::DOUBLE AS balance
FROM postings
