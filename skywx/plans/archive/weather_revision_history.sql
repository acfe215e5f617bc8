WITH deliveries AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY ciudad, weather_time) AS total,
           temperatura IS DISTINCT FROM lag(temperatura) OVER in_order
           OR velocidad_viento IS DISTINCT FROM lag(velocidad_viento) OVER in_order AS differs
    FROM weather_readings
    WHERE ciudad IS NOT NULL AND weather_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY ciudad, weather_time ORDER BY ingest_time, reading_id)
)
SELECT ciudad, weather_time, (row_number() OVER versions)::INT AS version, reading_id, temperatura, velocidad_viento,
       ingest_time AS known_from, lead(ingest_time) OVER versions AS known_to,
       coalesce(lead(place) OVER versions, total + 1) - place AS deliveries
FROM deliveries
WHERE place = 1 OR differs
WINDOW versions AS (PARTITION BY ciudad, weather_time ORDER BY place)
