SELECT start_kod, stop_kod, count(*) AS n_deliveries, count(DISTINCT carrier) AS n_carriers,
       sum(mpal)::DOUBLE AS mpal, sum(waga_br)::DOUBLE AS waga_br, sum(kwota)::DOUBLE AS kwota,
       median(km::DOUBLE) AS median_km
FROM exact_delivery_history
GROUP BY ALL
