SELECT ciudad, (weather_time AT TIME ZONE 'UTC')::DATE AS weather_date, count(*) AS readings,
       min(temperatura) AS min_temperature, max(temperatura) AS max_temperature, avg(temperatura) AS mean_temperature,
       avg(velocidad_viento) AS mean_wind, max(velocidad_viento) AS max_wind,
       first(weather_time ORDER BY velocidad_viento DESC, weather_time) FILTER (velocidad_viento IS NOT NULL)
           AS max_wind_time
FROM $current_readings
GROUP BY ALL
