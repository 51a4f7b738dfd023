WITH months AS (
    SELECT carrier, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM list_report_files
    GROUP BY carrier
)
SELECT carrier, month,
       CASE WHEN report_id IS NULL THEN 'missing'
            WHEN report_id IN (SELECT report_id FROM exact_trip_history) THEN 'ok'
            ELSE 'unusable' END AS status,
       report_id, (saved_on - last_day(month))::INT AS days_after
FROM months LEFT JOIN list_report_files USING (carrier, month)
