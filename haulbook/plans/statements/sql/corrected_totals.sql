-- Every totals line of both layouts under the corrected reading.
WITH both_layouts AS (
    SELECT 'plain' AS layout, report_id, line_no, line FROM statement_lines
    UNION ALL SELECT 'wide', report_id, line_no, col_a FROM wide_lines
),
marked AS (
    SELECT *,
           CASE WHEN starts_with(line, 'Nr rej.')
                THEN upper(regexp_replace(line[8:], '[^A-Za-z0-9]', '', 'g')) END AS sets_plate,
           regexp_extract(line, '\D(\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4}|\d\d-\d\d-\d\d)(\D|$)', 1) AS found,
           CASE WHEN NOT starts_with(line, 'Data ') THEN NULL
                WHEN found = '' OR found[5] = '-' THEN found
                ELSE right('20' || found[7:], 4) || found[3:6] || found[1:2] END AS sets_date
    FROM both_layouts
),
dated AS (
    SELECT *,
           if(sets_plate IS NOT NULL AND sets_plate IS DISTINCT FROM lag(sets_plate IGNORE NULLS)
              OVER (PARTITION BY layout, report_id ORDER BY line_no), '', sets_date) AS date_event
    FROM marked
),
filled AS (
    SELECT layout, report_id, line_no, line,
           nullif(last_value(sets_plate IGNORE NULLS) OVER above, '') AS plate,
           nullif(last_value(date_event IGNORE NULLS) OVER above, '') AS date_text,
           [piece FOR piece IN string_split(line, ' ')[2:] IF piece <> ''] AS tokens
    FROM dated
    WINDOW above AS (PARTITION BY layout, report_id ORDER BY line_no)
)
SELECT *,
       CASE WHEN starts_with(date_text, '20') THEN try_strptime(date_text, '%Y-%m-%d')::DATE END AS trip_date,
       CASE WHEN regexp_full_match(tokens[1], '[+-]?[0-9]{1,9}([,.][0-9]{1,9})?')
            THEN replace(tokens[1], ',', '.')::DECIMAL(28, 9) END AS mpal,
       CASE WHEN regexp_full_match(tokens[6], '[+-]?[0-9]{1,9}') THEN tokens[6]::BIGINT END AS stops,
       CASE WHEN regexp_full_match(tokens[7], '[+-]?[0-9]{1,9}([,.][0-9]{1,9})?')
            THEN replace(tokens[7], ',', '.')::DECIMAL(28, 9) END AS amount
FROM filled
WHERE starts_with(line, 'Razem')
