SELECT report_id, reg_number, date_text,
       row_number() OVER (PARTITION BY report_id, reg_number, date_text ORDER BY line_no) AS slot,
       mpal::DOUBLE AS mpal,
       count(*) OVER (PARTITION BY report_id, reg_number, date_text) AS n_loads
FROM plain_trips
