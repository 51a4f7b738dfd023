-- Every line with the vehicle and date in force, where they were set, and its figures if valid.
WITH filled AS (
    SELECT *,
           last_value(sets_vehicle IGNORE NULLS) OVER so_far AS reg_number,
           last_value(sets_date IGNORE NULLS) OVER so_far AS date_text,
           max(if(sets_vehicle IS NULL, NULL, line_no)) OVER so_far AS vehicle_line_no,
           max(if(sets_date IS NULL, NULL, line_no)) OVER so_far AS date_line_no,
           lag(sets_vehicle IGNORE NULLS) OVER so_far AS vehicle_before
    FROM marked_lines
    WINDOW so_far AS (PARTITION BY source, report_id ORDER BY line_no)
)
SELECT *,
       max(if(reg_number IS DISTINCT FROM vehicle_before, line_no, NULL))
           OVER (PARTITION BY source, report_id ORDER BY line_no) AS change_line_no,
       CASE WHEN regexp_full_match(tokens[1], '[+-]?[0-9]{1,9}([,.][0-9]{1,9})?')
            THEN replace(tokens[1], ',', '.')::DECIMAL(28, 9) END AS mpal,
       CASE WHEN regexp_full_match(tokens[6], '[+-]?[0-9]{1,9}') THEN tokens[6]::BIGINT END AS stops
FROM filled
