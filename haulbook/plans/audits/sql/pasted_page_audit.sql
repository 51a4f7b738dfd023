WITH footers AS (
    SELECT report_id, split_part(line, ' ', 2)::BIGINT AS page_no,
           nullif(split_part(line, ' ', 4), '')::BIGINT AS page_count
    FROM statement_lines
    WHERE regexp_full_match(line, 'Str\. [0-9]{1,9}( z [0-9]{1,9})? *')
      AND NOT regexp_matches(line, '^Str\. 0+( |$)')
),
expected AS (
    SELECT report_id, unnest(generate_series(1, max(greatest(page_no, page_count)))) AS page_no
    FROM footers
    GROUP BY report_id
),
skipped AS (
    SELECT *, page_no - row_number() OVER (PARTITION BY report_id ORDER BY page_no) AS run
    FROM (SELECT * FROM expected EXCEPT SELECT report_id, page_no FROM footers)
)
SELECT report_id, min(page_no) AS first_page, max(page_no) AS last_page, count(*) AS n_pages,
       'skipped' AS fault
FROM skipped
GROUP BY report_id, run
UNION ALL
SELECT report_id, page_no, page_no, count(*) - 1, 'repeated'
FROM footers
GROUP BY report_id, page_no
HAVING count(*) > 1
