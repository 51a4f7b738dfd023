SELECT upload_id, header.line AS first_record,
       count(*) FILTER (source = 'upload') AS n_trips,
       coalesce(sum(trip.mpal) FILTER (source = 'upload'), 0)::DOUBLE AS mpal,
       count(*) FILTER (source = 'upload_with_header') AS n_trips_if_kept,
       coalesce(sum(trip.mpal) FILTER (source = 'upload_with_header'), 0)::DOUBLE AS mpal_if_kept
FROM one_column_records AS header
LEFT JOIN (SELECT * FROM checked_trips WHERE status = 'ok') AS trip ON trip.report_id = upload_id
WHERE header.line_no = -1 AND regexp_matches(header.line, 'Nr rej|Data |Razem')
GROUP BY ALL
