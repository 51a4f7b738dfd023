SELECT report_id, reg_number, date_text,
       nullif(count(*) FILTER (source = 'pdf'), 0) AS pdf_trips,
       (sum(mpal) FILTER (source = 'pdf'))::DOUBLE AS pdf_mpal,
       (sum(stops) FILTER (source = 'pdf'))::BIGINT AS pdf_stops,
       nullif(count(*) FILTER (source = 'plain'), 0) AS csv_trips,
       (sum(mpal) FILTER (source = 'plain'))::DOUBLE AS csv_mpal,
       (sum(stops) FILTER (source = 'plain'))::BIGINT AS csv_stops,
       CASE WHEN csv_trips IS NULL THEN 'only_pdf'
            WHEN pdf_trips IS NULL THEN 'only_csv'
            WHEN (pdf_trips, pdf_mpal, pdf_stops) = (csv_trips, csv_mpal, csv_stops) THEN 'equal'
            ELSE 'differs' END AS status
FROM checked_trips AS trip
WHERE source IN ('pdf', 'plain') AND trip.status = 'ok'
  AND report_id IN (SELECT report_id FROM statement_pages INTERSECT SELECT report_id FROM statement_lines)
GROUP BY report_id, reg_number, date_text
