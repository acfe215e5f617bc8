SELECT call_sign, start_time, count(*) AS positions, count(*) FILTER (is_recent) AS with_weather,
       count(*) FILTER (is_recent AND velocidad_viento >= 40) AS high_wind,
       count(*) FILTER (is_recent AND temperatura <= 0) AS freezing,
       max(velocidad_viento) FILTER (is_recent) AS max_wind, min(temperatura) FILTER (is_recent) AS min_temperature
FROM (
    SELECT call_sign, start_time, temperatura, velocidad_viento, $delta_t <= 1800 AS is_recent
    FROM $track_points p ASOF LEFT JOIN $current_readings r ON p.ciudad = r.ciudad AND aviation_time >= weather_time
)
GROUP BY ALL
