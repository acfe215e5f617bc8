SELECT line_id, ac_index, airport_id, message_id, b.ciudad, flight, aviation_time, alt_baro, $km AS distance_km,
       velocidad_viento
FROM $timely_reports a JOIN airports b ON $km <= 20 JOIN $timely_weather w ON w.ciudad = b.ciudad
WHERE alt_baro < 5000 AND abs(a.lat) <= 90 AND abs(a.lon) <= 180
  AND velocidad_viento >= 40 AND $delta_t BETWEEN 0 AND 1800
