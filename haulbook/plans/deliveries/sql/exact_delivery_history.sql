-- The typed deliveries of the current monthly files, with exact figures.
WITH typed AS (
    SELECT delivery.*, carrier, month,
           coalesce(staw IS NULL AND regexp_full_match(stref, '[0-9]+'), false) AS lone_rate,
           [mpal, km, if(lone_rate, stref, staw), waga_br, waga_przel, kwota] AS texts,
           [CASE WHEN regexp_full_match(text, '[0-9]{1,9}(,[0-9]{1,9})?')
                 THEN replace(text, ',', '.')::DECIMAL(19, 9) END FOR text IN texts] AS numbers
    FROM extract_delivery_details AS delivery JOIN list_report_files USING (report_id)
    WHERE month IS NOT NULL
)
SELECT report_id, page_no, pos, carrier, month, start_kod, start_miasto, stop_kod, stop_miasto, miejsce, nr,
       numbers[1] AS mpal, numbers[2] AS km, if(lone_rate, NULL, stref) AS stref, numbers[3] AS staw,
       numbers[4] AS waga_br, numbers[5] AS waga_przel, numbers[6] AS kwota, kosztow, konto,
       (list_count(texts) - list_count(numbers))::INT AS n_bad
FROM typed
