-- The records of the readable one-column uploads. The header has line_no -1.
SELECT upload_id, record_no - 1 AS line_no, fields[1] AS line
FROM upload_fields
QUALIFY max(len(fields)) OVER (PARTITION BY upload_id) = 1
