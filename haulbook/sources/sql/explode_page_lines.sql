WITH split AS (
    SELECT DISTINCT report_id, page_no, string_split(page_text, chr(10)) AS pieces FROM statement_pages
),
pieces AS (
    SELECT report_id, page_no, generate_subscripts(pieces, 1) - 1 AS pos, unnest(pieces) AS line FROM split
)
SELECT report_id, page_no, pos,
       row_number() OVER (PARTITION BY report_id ORDER BY page_no, pos) - 1 AS line_no, line
FROM pieces
