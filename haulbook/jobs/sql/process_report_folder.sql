WITH files AS (
    SELECT carrier, file_name[1:7] AS report_name, upload_id
    FROM report_uploads
    WHERE carrier IS NOT NULL AND regexp_full_match(file_name, '\d{4}_\d\d\.csv')
    QUALIFY row_number() OVER (PARTITION BY carrier, file_name ORDER BY received_at DESC, upload_id DESC) = 1
)
SELECT carrier, report_name, reg_number, sum(mpal)::DOUBLE AS mpal, sum(stops)::BIGINT AS stops
FROM files JOIN checked_trips ON source = 'upload' AND report_id = upload_id AND status = 'ok'
GROUP BY ALL
