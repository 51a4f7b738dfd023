WITH billed AS (
    SELECT report_id, count(*) AS n, sum(amount) AS total FROM exact_trip_history GROUP BY ALL
),
audited AS (
    SELECT report_id, delivery.kwota, billing_no IS NOT NULL AS is_double,
           NOT is_double AND staw <> usual AS is_off, (staw - usual) * mpal AS excess
    FROM exact_delivery_history AS delivery
    LEFT JOIN double_billed_shipments USING (report_id, page_no, pos)
    LEFT JOIN usual_rates USING (start_kod, stref, month)
),
delivered AS (
    SELECT report_id, count(*) AS n, sum(kwota) AS total,
           count(*) FILTER (is_double OR is_off) AS n_disputed,
           sum(kwota) FILTER (is_double) AS double_kwota, sum(excess) FILTER (is_off) AS rate_excess
    FROM audited
    GROUP BY ALL
)
SELECT carrier, month, report_id,
       coalesce(billed.n, 0) AS n_trips, coalesce(billed.total, 0)::DOUBLE AS amount,
       coalesce(delivered.n, 0) AS n_deliveries, coalesce(delivered.total, 0)::DOUBLE AS kwota,
       if(billed.n > 0 AND delivered.n > 0,
          coalesce(billed.total, 0) - coalesce(delivered.total, 0), NULL)::DOUBLE AS gap,
       coalesce(n_disputed, 0) AS n_disputed, coalesce(double_kwota, 0)::DOUBLE AS double_kwota,
       coalesce(rate_excess, 0)::DOUBLE AS rate_excess
FROM list_report_files LEFT JOIN billed USING (report_id) LEFT JOIN delivered USING (report_id)
WHERE month IS NOT NULL
