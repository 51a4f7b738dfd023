-- The lines of every source, each with the vehicle or date it sets and its tokens if it is totals.
WITH all_lines AS (
    SELECT 'plain' AS source, report_id, line_no, line FROM statement_lines
    UNION ALL SELECT 'wide', report_id, line_no, col_a FROM wide_lines
    UNION ALL SELECT 'wide_upload', upload_id, line_no, col_a FROM scan_wide_report
    UNION ALL SELECT 'pdf', report_id, line_no, line FROM explode_page_lines
    UNION ALL SELECT 'upload', upload_id, line_no, line FROM scan_report_lines
    UNION ALL SELECT 'upload_with_header', upload_id, line_no, line FROM one_column_records
)
SELECT *,
       regexp_matches(line, 'Nr rej|Data |Razem') AS has_marker,
       if(starts_with(line, 'Nr rej. '), replace(line, 'Nr rej. ', ''), line) AS stripped,
       CASE WHEN has_marker AND NOT regexp_matches(stripped, '^(Data|Razem)')
            THEN nullif(stripped, '') END AS sets_vehicle,
       CASE WHEN NOT has_marker OR NOT starts_with(line, 'Data') THEN NULL
            WHEN source LIKE 'wide%' THEN nullif(regexp_replace(
                replace(line, 'Data', ''),
                '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '')
            ELSE nullif(regexp_extract(line, '\d\d-\d\d-\d\d'), '') END AS sets_date,
       CASE WHEN starts_with(line, 'Razem') THEN string_split(line, ' ')[2:] END AS tokens
FROM all_lines
