SELECT trip.report_id, trip.line_no, trip.reg_number, trip.vehicle_line_no, trip.date_line_no,
       NOT starts_with(header.line, 'Nr rej. ') AS false_vehicle,
       trip.change_line_no > trip.date_line_no AS inherited_date,
       list_contains(trip.tokens[2:5], '') AS shifted
FROM plain_trips AS trip
JOIN statement_lines AS header ON header.report_id = trip.report_id AND header.line_no = trip.vehicle_line_no
WHERE false_vehicle OR inherited_date OR shifted
