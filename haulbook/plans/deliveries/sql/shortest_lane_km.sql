WITH RECURSIVE lanes AS (
    SELECT start_kod, stop_kod, min(km) AS length, count(*) AS n
    FROM exact_delivery_history
    WHERE km IS NOT NULL
    GROUP BY ALL
),
routes (kod, distance, n_lanes) USING KEY (kod) AS (
    (SELECT start_kod, 0::DECIMAL(28, 9), 0 FROM lanes GROUP BY start_kod ORDER BY sum(n) DESC, start_kod LIMIT 1)
    UNION ALL
    (SELECT DISTINCT ON (stop_kod) stop_kod, routes.distance + length AS longer, routes.n_lanes + 1 AS more
     FROM routes
     JOIN lanes ON start_kod = routes.kod
     LEFT JOIN recurring.routes AS known ON known.kod = stop_kod
     WHERE known.kod IS NULL OR (longer, more) < (known.distance, known.n_lanes)
     ORDER BY longer, more)
)
SELECT kod, distance::DOUBLE AS km, n_lanes FROM routes
