SELECT line_id, ac_index, message_id, ciudad, flight, alt_baro, aviation_time, weather_time,
       temperatura, velocidad_viento, $delta_t AS deltaT
FROM $timely_reports JOIN $timely_weather USING (ciudad)
WHERE $delta_t BETWEEN -1800 AND 60
