WITH traced AS (
    SELECT *,
           last_value(if(starts_with(line, 'Nr rej. '), sets_vehicle, NULL) IGNORE NULLS)
               OVER (PARTITION BY report_id ORDER BY line_no) AS strict_vehicle
    FROM plain_marker_lines
),
variants AS (SELECT unnest(['default', 'strict_markers', 'reset_date', 'vehicle_day']) AS variant),
trips AS (
    SELECT report_id, variant, mpal, stops,
           if(variant = 'strict_markers', strict_vehicle, reg_number) AS vehicle
    FROM traced, variants
    WHERE len(tokens) >= 6 AND vehicle IS NOT NULL AND date_text IS NOT NULL
      AND (variant <> 'reset_date' OR date_line_no > change_line_no)
      AND mpal IS NOT NULL AND stops IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (
        PARTITION BY report_id, variant, tokens, if(variant = 'vehicle_day', [reg_number, date_text], []))
)
SELECT report_id, variant, count(vehicle) AS n_trips, count(DISTINCT vehicle) AS n_vehicles,
       coalesce(sum(mpal), 0)::DOUBLE AS mpal, coalesce(sum(stops), 0)::BIGINT AS stops
FROM (SELECT DISTINCT report_id, variant FROM statement_lines, variants)
LEFT JOIN trips USING (report_id, variant)
GROUP BY ALL
