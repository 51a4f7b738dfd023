SELECT report_id, line_no, trip.mpal::DOUBLE AS mpal, coalesce(n, 0) AS n_deliveries,
       coalesce(delivered, 0)::DOUBLE AS delivered_mpal,
       CASE WHEN n IS NULL THEN 'no_deliveries'
            WHEN delivered = trip.mpal THEN 'equal'
            WHEN delivered > trip.mpal THEN 'over'
            ELSE 'under' END AS status
FROM plain_trips AS trip LEFT JOIN delivered_sums USING (report_id, tokens)
