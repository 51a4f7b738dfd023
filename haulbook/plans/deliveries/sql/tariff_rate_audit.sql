SELECT report_id, page_no, pos, nr, billed.staw::DOUBLE AS staw, usual::DOUBLE AS usual_staw, n_usual,
       ((billed.staw - usual) * mpal)::DOUBLE AS excess
FROM exact_delivery_history AS billed JOIN usual_rates USING (start_kod, stref, month)
WHERE billed.staw <> usual
