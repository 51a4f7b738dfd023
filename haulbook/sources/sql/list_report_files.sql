SELECT carrier, file_name, report_id, saved_at::DATE AS saved_on,
       count(*) OVER (PARTITION BY carrier, file_name) AS n_saves,
       CASE WHEN regexp_full_match(file_name, '20\d\d_(0[1-9]|1[0-2])\.csv')
            THEN make_date(file_name[1:4]::INT, file_name[6:7]::INT, 1) END AS month
FROM report_files
WHERE NOT contains(file_name, '/')
QUALIFY row_number() OVER (PARTITION BY carrier, file_name ORDER BY saved_at DESC, report_id DESC) = 1
