WITH cells AS (SELECT * EXCLUDE (source) FROM sheet_values WHERE source = 'wide'),
calendar AS (
    SELECT DISTINCT report_id, 'stops' AS sheet, reg_number, strftime(day, '%Y-%m-%d') AS day_text
    FROM cells, generate_series(DATE '2024-09-01', DATE '2024-09-30', INTERVAL 1 DAY) AS days (day)
)
SELECT * FROM cells WHERE sheet <> 'stops'
UNION ALL
SELECT report_id, sheet, reg_number, day_text, '', coalesce(value, 0), NULL
FROM calendar LEFT JOIN cells USING (report_id, sheet, reg_number, day_text)
