SELECT line_id, ac_index, message_id, r.ciudad, flight, aviation_time, temperatura, velocidad_viento, $delta_t AS deltaT
FROM $timely_reports r LEFT JOIN $timely_weather w
    ON r.ciudad = w.ciudad AND epoch(aviation_time) BETWEEN epoch(weather_time) - 1800 AND epoch(weather_time) + 60
