SELECT * REPLACE (mpal::DOUBLE AS mpal, km::DOUBLE AS km, staw::DOUBLE AS staw, waga_br::DOUBLE AS waga_br,
                  waga_przel::DOUBLE AS waga_przel, kwota::DOUBLE AS kwota)
FROM exact_delivery_history
