WITH choices AS (
    SELECT position_id, p.ciudad, arg_max(r, (weather_time, r.ingest_time, reading_id)) AS best,
           arg_max(reading_id, (weather_time, r.ingest_time, reading_id)) FILTER (r.ingest_time <= p.ingest_time)
               AS old_reading_id
    FROM aircraft_positions p JOIN weather_readings r ON p.ciudad = r.ciudad AND $delta_t BETWEEN 0 AND 1800
    GROUP BY ALL
)
SELECT position_id, ciudad, old_reading_id, best.reading_id AS new_reading_id, best.weather_time,
       best.temperatura, best.velocidad_viento
FROM choices
WHERE old_reading_id IS DISTINCT FROM best.reading_id
