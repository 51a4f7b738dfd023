-- The name of each CSV upload's report in plain characters.
SELECT upload_id,
       regexp_replace(translate(report_name, 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ'),
                      '[^A-Za-z0-9_-]', '_', 'g') AS stem
FROM admit_report_files
