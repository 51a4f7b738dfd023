-- The delivery lines above each report's distinct totals, counted and summed.
WITH closed AS (
    SELECT report_id, line_no,
           lead(tokens IGNORE NULLS) OVER (PARTITION BY report_id ORDER BY line_no) AS tokens
    FROM marked_lines
    WHERE source = 'plain'
),
typed AS (
    SELECT report_id, tokens,
           [CASE WHEN regexp_full_match(text, '[0-9]{1,9}(,[0-9]{1,9})?')
                 THEN replace(text, ',', '.')::DECIMAL(28, 9) END FOR text IN [mpal, kwota]] AS numbers
    FROM delivery_lines JOIN closed USING (report_id, line_no)
    WHERE source = 'plain'
)
SELECT report_id, tokens, count(*) AS n, count(numbers[2]) AS n_priced,
       coalesce(sum(numbers[1]), 0) AS delivered, coalesce(sum(numbers[2]), 0) AS charged
FROM typed
GROUP BY report_id, tokens
