SELECT ciudad, to_timestamp(floor(epoch(aviation_time) / 3600) * 3600) AS window_start, count(*) AS pairs,
       avg(temperatura) AS mean_temperature, avg(velocidad_viento) AS mean_wind, avg($delta_t) AS mean_delta_t
FROM $timely_reports JOIN $timely_weather USING (ciudad)
WHERE $delta_t BETWEEN -1800 AND 60
GROUP BY ALL
