SELECT report_id, sheet, record_no, len(record.fields) AS n_fields, array_to_string(record.fields, '|') AS fields
FROM sheet_records AS record
WHERE source = 'plain'
