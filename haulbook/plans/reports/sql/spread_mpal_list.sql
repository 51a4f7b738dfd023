WITH lists AS (
    SELECT report_id, reg_number, date_text, n_records AS n_loads,
           max(n_records) OVER (PARTITION BY report_id) AS longest
    FROM daily_totals
)
SELECT report_id, reg_number, date_text, slot, mpal, n_loads
FROM (SELECT *, unnest(generate_series(1, longest)) AS slot FROM lists)
LEFT JOIN daily_mpal_list USING (report_id, reg_number, date_text, slot, n_loads)
