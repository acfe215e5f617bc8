WITH polled AS (
    SELECT * FROM $answers WHERE good AND weather_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ciudad, weather_time ORDER BY polled_at DESC, response_id DESC) = 1
),
sent AS (
    SELECT * FROM $weather_rows WHERE ciudad IS NOT NULL AND weather_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ciudad, weather_time ORDER BY ingest_time DESC, message_id DESC) = 1
)
SELECT ciudad, count(response_id + message_id) AS in_both,
       count(*) FILTER (message_id IS NULL) AS only_polled, count(*) FILTER (response_id IS NULL) AS only_on_topic,
       avg(abs(p.temperatura - s.temperatura)) AS mean_temperature_gap,
       avg(abs(p.velocidad_viento - s.velocidad_viento)) AS mean_wind_gap
FROM polled p FULL JOIN sent s USING (ciudad, weather_time)
GROUP BY ciudad
