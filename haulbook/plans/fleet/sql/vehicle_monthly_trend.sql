WITH months AS (
    SELECT carrier, plate, month, count(*) AS n_trips, count(DISTINCT trip_date) AS active_days,
           sum(mpal) AS mpal, sum(stops)::BIGINT AS stops
    FROM exact_trip_history
    GROUP BY ALL
)
SELECT carrier, plate, this.month, this.n_trips, this.active_days, this.mpal::DOUBLE AS mpal, this.stops,
       (sum(other.mpal) FILTER (other.month = this.month - INTERVAL 1 MONTH))::DOUBLE AS previous_mpal,
       (sum(other.mpal) FILTER (other.month BETWEEN date_trunc('year', this.month) AND this.month))::DOUBLE
           AS year_mpal
FROM months AS this JOIN months AS other USING (carrier, plate)
GROUP BY ALL
