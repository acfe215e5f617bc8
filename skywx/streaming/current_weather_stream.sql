SELECT ciudad, message_id, weather_time, temperatura, velocidad_viento, count(*) OVER city AS messages
FROM $weather_rows
WHERE ciudad IS NOT NULL AND weather_time IS NOT NULL
WINDOW city AS (PARTITION BY ciudad)
QUALIFY row_number() OVER (city ORDER BY weather_time DESC, ingest_time DESC, message_id DESC) = 1
