SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY reg_number, date_text) AS row_no
FROM daily_totals
