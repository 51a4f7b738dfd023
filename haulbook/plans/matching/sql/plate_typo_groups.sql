WITH RECURSIVE plates AS (
    SELECT carrier, plate, count(*) AS n_trips, sum(mpal) AS mpal FROM exact_trip_history GROUP BY ALL
),
spellings (carrier, plate, n_trips, spelling) AS (
    SELECT carrier, plate, n_trips, plate FROM plates
    UNION
    SELECT carrier, spellings.plate, spellings.n_trips, plates.plate
    FROM spellings JOIN plates USING (carrier)
    WHERE levenshtein(spelling, plates.plate) = 1
)
SELECT own.carrier, own.plate, own.n_trips, first(spelling ORDER BY other.n_trips DESC, spelling) AS main_plate,
       count(*) AS n_plates, sum(mpal)::DOUBLE AS group_mpal
FROM spellings AS own JOIN plates AS other ON other.carrier = own.carrier AND other.plate = spelling
GROUP BY ALL
