WITH sites AS (
    SELECT * FROM $current_readings JOIN $polling_sites USING (ciudad) WHERE temperatura + velocidad_viento IS NOT NULL
),
weighted AS (
    SELECT position_id, temperatura, velocidad_viento, 1 / pow(greatest($km, 1), 2) AS weight
    FROM aircraft_positions a JOIN sites b ON epoch(weather_time) = floor(epoch(aviation_time) / 900) * 900
    WHERE $km <= 100
)
SELECT position_id, count(weight) AS sites, sum(temperatura * weight) / sum(weight) AS temperatura,
       sum(velocidad_viento * weight) / sum(weight) AS velocidad_viento
FROM aircraft_positions LEFT JOIN weighted USING (position_id)
WHERE aviation_time IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY position_id
