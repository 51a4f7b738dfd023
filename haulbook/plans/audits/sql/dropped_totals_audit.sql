SELECT totals.report_id, totals.line_no,
       CASE WHEN len(totals.tokens) < 6 THEN 'short'
            WHEN totals.reg_number IS NULL THEN 'no_vehicle'
            WHEN totals.date_text IS NULL THEN 'no_date'
            WHEN kept.line_no < totals.line_no
                THEN if(kept.reg_number = totals.reg_number AND kept.date_text = totals.date_text,
                        'repeat', 'collision')
            WHEN totals.mpal IS NULL OR totals.stops IS NULL THEN 'bad_number'
            WHEN kept.trip_date IS NULL THEN 'bad_date' END AS reason,
       totals.reg_number, totals.date_text,
       CASE WHEN reason IN ('repeat', 'collision') THEN kept.line_no END AS kept_line_no
FROM plain_marker_lines AS totals
LEFT JOIN checked_trips AS kept USING (source, report_id, tokens)
WHERE totals.tokens IS NOT NULL AND reason IS NOT NULL
