-- For every ordered pair of reports, a report with itself too, the shipments in both and in either.
WITH shipments AS (
    SELECT *, count(*) OVER (PARTITION BY report_id) AS size
    FROM (SELECT DISTINCT report_id, nr FROM delivery_lines WHERE source = 'plain')
)
SELECT a.report_id AS report_a, b.report_id AS report_b, count(*) AS n_shared,
       a.size + b.size - count(*) AS n_either
FROM shipments AS a JOIN shipments AS b USING (nr)
GROUP BY a.report_id, b.report_id, a.size, b.size
