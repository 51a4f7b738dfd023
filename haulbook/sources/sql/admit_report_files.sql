SELECT DISTINCT upload_id, file_name,
       CASE WHEN ends_with(file_name, '.csv') THEN left(file_name, length(file_name) - 4) END AS report_name,
       CASE WHEN file_name IS NULL THEN 'no_file'
            WHEN file_name = '' THEN 'empty_name'
            WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv' END AS reject_reason
FROM report_uploads
