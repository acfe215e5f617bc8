WITH traffic AS (
    SELECT ciudad, floor(epoch(aviation_time) / 3600) AS hour, count(DISTINCT call_sign) AS flights
    FROM $identified
    WHERE ciudad IS NOT NULL
    GROUP BY ALL
),
weather AS (
    SELECT ciudad, floor(epoch(weather_time) / 3600) AS hour, avg(temperatura) AS mean_temperature,
           max(velocidad_viento) AS max_wind
    FROM $current_readings
    GROUP BY ALL
)
SELECT ciudad, (row_number() OVER (PARTITION BY ciudad ORDER BY flights DESC, hour))::INT AS place,
       to_timestamp(hour * 3600) AS hour_start, flights, mean_temperature, max_wind
FROM traffic LEFT JOIN weather USING (ciudad, hour)
QUALIFY place <= 3
