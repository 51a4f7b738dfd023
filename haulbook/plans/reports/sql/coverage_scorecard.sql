WITH cells AS (
    SELECT *, sum((color <> 'green')::INT) OVER (PARTITION BY report_id, reg_number) AS n_off
    FROM coverage_check
)
SELECT report_id,
       count(*) FILTER (color = 'orange') AS n_orange,
       count(*) FILTER (color = 'red') AS n_red,
       count(*) FILTER (color = 'green') AS n_green,
       count(*) FILTER (color = 'blue') AS n_blue,
       n_green / count(*) AS green_share,
       first(reg_number ORDER BY n_off DESC, reg_number) FILTER (n_off > 0) AS worst_vehicle
FROM cells
GROUP BY report_id
