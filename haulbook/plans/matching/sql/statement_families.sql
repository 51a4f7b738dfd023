WITH RECURSIVE relatives (report_id, relative) AS (
    SELECT DISTINCT report_id, report_id FROM statement_lines
    UNION
    SELECT report_id, report_b FROM relatives JOIN shared_shipments ON report_a = relative
)
SELECT report_id, min(relative) AS family_id, count(*) AS n_reports FROM relatives GROUP BY ALL
