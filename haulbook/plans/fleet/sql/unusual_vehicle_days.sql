WITH centred AS (
    SELECT *, median(mpal::DECIMAL(34, 12)) OVER (PARTITION BY plate) AS middle
    FROM plate_days
    QUALIFY count(*) OVER (PARTITION BY plate) >= 10
),
measured AS (SELECT *, median(abs(mpal - middle)) OVER (PARTITION BY plate) AS deviation FROM centred)
SELECT plate, trip_date, measured.mpal::DOUBLE AS mpal, middle::DOUBLE AS median_mpal, deviation::DOUBLE AS spread
FROM measured
WHERE abs(measured.mpal - middle) > 5 * deviation
