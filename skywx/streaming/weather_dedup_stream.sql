SELECT ciudad, weather_time, message_id, ingest_time, temperatura, velocidad_viento
FROM $timely_weather
WHERE ciudad IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ciudad, weather_time ORDER BY ingest_time, message_id) = 1
