SELECT * REPLACE (mpal::DOUBLE AS mpal, amount::DOUBLE AS amount) FROM exact_trip_history
