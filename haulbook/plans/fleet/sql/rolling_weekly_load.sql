SELECT plate, this.trip_date, this.mpal::DOUBLE AS mpal, sum(other.mpal)::DOUBLE AS mpal_7d,
       sum(other.stops)::BIGINT AS stops_7d, count(*)::INT AS active_days_7d
FROM plate_days AS this JOIN plate_days AS other USING (plate)
WHERE this.trip_date - other.trip_date BETWEEN 0 AND 6
GROUP BY ALL
