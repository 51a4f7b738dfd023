WITH expected AS (
    SELECT report_id, unnest(generate_series(1, max(page_no))) AS page_no FROM statement_pages GROUP BY report_id
),
missing AS (
    SELECT *, page_no - row_number() OVER (PARTITION BY report_id ORDER BY page_no) AS run
    FROM (SELECT * FROM expected EXCEPT SELECT report_id, page_no FROM statement_pages WHERE page_text <> '')
)
SELECT report_id, min(page_no) AS first_page, max(page_no) AS last_page, count(*) AS n_pages
FROM missing
GROUP BY report_id, run
