WITH sequences AS (
    SELECT report_id, list((reg_number, date_text, mpal, stops) ORDER BY line_no) AS trips
    FROM plain_trips
    GROUP BY ALL
)
SELECT report_id, min(report_id) OVER (PARTITION BY trips) AS group_id,
       count(*) OVER (PARTITION BY trips) AS n_reports, len(trips) AS n_trips
FROM sequences
QUALIFY n_reports > 1
