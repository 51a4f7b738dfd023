WITH trips AS (
    SELECT report_id, line_no, tokens,
           CASE WHEN regexp_full_match(tokens[7], '[+-]?[0-9]{1,9}([,.][0-9]{1,9})?')
                THEN replace(tokens[7], ',', '.')::DECIMAL(28, 9) END AS stated
    FROM plain_trips
)
SELECT report_id, line_no, stated::DOUBLE AS amount, coalesce(n, 0) AS n_deliveries,
       coalesce(n - n_priced, 0) AS n_unpriced, coalesce(charged, 0)::DOUBLE AS delivered_amount,
       CASE WHEN stated IS NULL THEN 'no_amount'
            WHEN n IS NULL THEN 'no_deliveries'
            WHEN charged = stated THEN 'equal'
            WHEN charged > stated THEN 'over'
            ELSE 'under' END AS status
FROM trips LEFT JOIN delivered_sums USING (report_id, tokens)
