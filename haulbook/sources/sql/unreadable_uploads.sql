SELECT DISTINCT upload_id, file_name,
       CASE WHEN content IS NULL THEN 'no_content'
            WHEN upload_id IN (SELECT upload_id FROM upload_fields) THEN 'too_many_fields'
            WHEN regexp_full_match(content || chr(10), '\x{FEFF}?(("[ \t]*"|[ \t]*)[\r\n])*') THEN 'no_header'
            ELSE 'bad_quoting' END AS reason
FROM report_uploads
WHERE ends_with(file_name, '.csv') AND upload_id NOT IN (SELECT upload_id FROM one_column_records)
