WITH visits AS (
    SELECT DISTINCT (report_id, reg_number, date_text, totals_line) AS tour, stop_kod AS kod
    FROM deliveries_with_vehicle JOIN list_report_files USING (report_id)
    WHERE month IS NOT NULL AND reg_number IS NOT NULL AND date_text IS NOT NULL AND totals_line IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY kod) AS n FROM visits)
SELECT a.kod AS kod_a, b.kod AS kod_b, count(*) AS n_rounds, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT tour) FROM visits) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.tour = b.tour AND a.kod < b.kod
GROUP BY a.kod, b.kod, a.n, b.n
HAVING count(*) >= 3
