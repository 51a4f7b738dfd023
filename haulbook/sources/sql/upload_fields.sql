-- Every field of the well-quoted CSV uploads, with its non-blank record numbered from 0.
WITH files AS (
    SELECT DISTINCT upload_id, regexp_replace(content, '^\x{FEFF}', '') || chr(10) AS text
    FROM report_uploads
    WHERE ends_with(file_name, '.csv')
),
tokenized AS (
    SELECT upload_id,
           regexp_extract_all(text, '("(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)(,|\r\n|\n|\r)', 1) AS raws,
           regexp_extract_all(text, '("(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)(,|\r\n|\n|\r)', 2) AS ends
    FROM files
    WHERE regexp_full_match(text, '(("([^"]|"")*"|[^",\r\n][^,\r\n]*|)(,|\r\n|\n|\r))*')
),
cells AS (
    SELECT upload_id, generate_subscripts(raws, 1) AS i, unnest(raws) AS raw, unnest(ends) AS ending
    FROM tokenized
),
records AS (
    SELECT upload_id, record, list(field ORDER BY i) AS fields
    FROM (
        SELECT upload_id, i,
               if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS field,
               sum((ending <> ',')::INT) OVER (PARTITION BY upload_id ORDER BY i)
                   - (ending <> ',')::INT AS record
        FROM cells
    )
    GROUP BY ALL
)
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY record) - 1 AS record_no, fields
FROM records
WHERE len(fields) > 1 OR NOT regexp_full_match(fields[1], '[ \t]*')
