SELECT position_id, p.ciudad, aviation_time, reading_id, weather_time, temperatura, velocidad_viento,
       $delta_t AS deltaT, $delta_t > 1800 AS stale
FROM aircraft_positions p ASOF LEFT JOIN $current_readings r ON p.ciudad = r.ciudad AND aviation_time >= weather_time
