-- The delivery lines of the PDFs and of the one-column statements. An absent field is null.
WITH both_sources AS (
    SELECT 'pdf' AS source, report_id, line_no, line FROM explode_page_lines
    UNION ALL SELECT 'plain', report_id, line_no, line FROM statement_lines
),
matched AS (
    SELECT source, report_id, line_no, unnest(regexp_extract(
        line,
        ('(\d{2,5})\s+([L]+)\s+(\d{2,5})\s+([L]+)\s+([L0-9&.]+)\s+(\d{15})\s+(\d+,\d+|\d+)\s+(\d+)\s+'
         || '(\w+)?\s*(\d+)?\s+([\d,]+)\s*/\s+([\d,]+)\s+\d\s+([\d,]+)?\s+(\d+)?\s+(\d+)?')
            .replace('L', 'A-Za-z \-ąćęłńóśźżĄĆĘŁŃÓŚŹŻ')
            .replace('\d', '\p{Nd}')
            .replace('\w', '[\pL\pN_]')
            .replace('\s', '[\t-\r\x1c-\x1f\x85\pZ]'),
        ['start_kod', 'start_miasto', 'stop_kod', 'stop_miasto', 'miejsce', 'nr', 'mpal', 'km', 'stref',
         'staw', 'waga_br', 'waga_przel', 'kwota', 'kosztow', 'konto']))
    FROM both_sources
)
SELECT source, report_id, line_no, nullif(COLUMNS(* EXCLUDE (source, report_id, line_no)), '')
FROM matched
WHERE nr <> ''
