-- The ledger of a finished backfill, less the start that finished each report.
SELECT report_id, status, count(*) AS n_lines, coalesce(n_trips, 0) AS n_trips, coalesce(mpal, 0) AS mpal
FROM statement_lines JOIN report_ledger USING (report_id)
GROUP BY ALL
