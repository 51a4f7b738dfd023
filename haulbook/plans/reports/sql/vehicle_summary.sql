SELECT report_id, reg_number, sum(mpal)::DOUBLE AS mpal, sum(stops)::BIGINT AS stops
FROM plain_trips
GROUP BY ALL
