-- One reading per city and time.
SELECT * FROM weather_readings
WHERE ciudad IS NOT NULL AND weather_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ciudad, weather_time ORDER BY ingest_time DESC, reading_id DESC) = 1
