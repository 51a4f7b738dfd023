SELECT report_id, page_no, pos, nr, kwota::DOUBLE AS kwota,
       row_number() OVER billings AS billing_no,
       first(report_id) OVER billings AS first_report_id,
       CASE WHEN report_id = first_report_id THEN 'same_report'
            WHEN carrier = first(carrier) OVER billings THEN 'same_carrier'
            ELSE 'other_carrier' END AS scope
FROM exact_delivery_history
WINDOW billings AS (PARTITION BY nr ORDER BY month, report_id, page_no, pos)
QUALIFY billing_no > 1
