-- The first complete totals line per report and tokens, with its report's status.
WITH firsts AS (
    SELECT filled_lines.*, if(source LIKE 'wide%', iso_date, guessed_date) AS trip_date
    FROM filled_lines JOIN date_meanings USING (date_text)
    WHERE len(tokens) >= 6 AND reg_number IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY source, report_id, tokens)
)
SELECT *,
       CASE WHEN bool_or(mpal IS NULL OR stops IS NULL) OVER report THEN 'bad_number'
            WHEN bool_or(trip_date IS NULL) OVER report THEN 'bad_date'
            ELSE 'ok' END AS status
FROM firsts
WINDOW report AS (PARTITION BY source, report_id)
