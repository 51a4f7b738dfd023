-- Every printed row of the sheets in both layouts, as a list of fields.
WITH trips AS (SELECT * FROM checked_trips WHERE source IN ('plain', 'wide') AND status = 'ok'),
matrix AS (
    SELECT source, report_id, reg_number, date_text, cell.trip_date, cell.stops, n_records,
           coalesce(sum(trip.mpal), 0) AS mpal
    FROM matrix_cells AS cell LEFT JOIN trips AS trip USING (source, report_id, reg_number, date_text)
    WHERE source IN ('plain', 'wide')
    GROUP BY ALL
),
lists AS (
    SELECT source, report_id, reg_number, date_text, list(mpal ORDER BY line_no) AS loads,
           max(count(*)) OVER (PARTITION BY source, report_id) AS longest
    FROM trips
    GROUP BY source, report_id, reg_number, date_text
),
cells (source, report_id, sheet, corner, labels, place, heading, value) AS (
    SELECT source, report_id, 'mpal_stop', ['reg_number'], [reg_number], 0, 'mpal', sum(mpal)
    FROM matrix GROUP BY ALL
    UNION ALL
    SELECT source, report_id, 'mpal_stop', ['reg_number'], [reg_number], 0, 'stops', sum(stops)::BIGINT
    FROM matrix GROUP BY ALL
    UNION ALL
    SELECT source, report_id, 'mpal', ['date'], [date_text], 0, reg_number, mpal FROM matrix
    UNION ALL
    SELECT source, report_id, 'stops', ['date'], [trip_date::VARCHAR], 0, reg_number, sum(stops)::BIGINT
    FROM matrix WHERE source = 'plain' GROUP BY ALL
    UNION ALL
    SELECT 'wide', report_id, sheet, ['date'], [day_text], 0, reg_number, value::BIGINT
    FROM build_wide_report_bundle WHERE sheet = 'stops'
    UNION ALL
    SELECT source, report_id, 'del_rec', ['reg_number'], [reg_number], 0, date_text, n_records FROM matrix
    UNION ALL
    SELECT source, report_id, 'mpal-perday', ['reg_number', 'date'], [reg_number, date_text],
           slot, 'mpal_' || slot, loads[slot]
    FROM (SELECT *, unnest(generate_series(1, longest)) AS slot FROM lists)
),
body AS (
    SELECT source, report_id, sheet, labels,
           corner || list(heading ORDER BY place, heading) AS header,
           labels || list(coalesce(regexp_replace(value::DECIMAL(38, 9)::VARCHAR, '\.?0*$', ''), '')
                          ORDER BY place, heading) AS fields
    FROM cells
    GROUP BY source, report_id, sheet, corner, labels
)
SELECT DISTINCT source, report_id, sheet, 0::BIGINT AS record_no, header AS fields FROM body
UNION ALL
SELECT source, report_id, sheet, row_number() OVER (PARTITION BY source, report_id, sheet ORDER BY labels), fields
FROM body
