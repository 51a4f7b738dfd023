SELECT report_id, reg_number, date_text,
       sum(mpal)::DOUBLE AS mpal, sum(stops)::BIGINT AS stops, count(*) AS n_records
FROM plain_trips
GROUP BY ALL
