WITH readings AS $current_readings,
exposed AS (
    SELECT p.*, weather_time, velocidad_viento AS wind
    FROM aircraft_positions p JOIN readings r
        ON p.ciudad = r.ciudad AND epoch(weather_time) = floor(epoch(aviation_time) / 900) * 900
    WHERE alt_baro < 10000 AND abs(lat) <= 90 AND abs(lon) <= 180 AND velocidad_viento >= 40
),
calm AS (SELECT *, velocidad_viento AS wind FROM airports JOIN readings USING (ciudad) WHERE velocidad_viento < 30)
SELECT position_id, (row_number() OVER (PARTITION BY position_id ORDER BY $km, airport_id DESC))::INT AS choice,
       airport_id, $km AS distance_km, a.wind AS wind_here, b.wind AS wind_there
FROM exposed a JOIN calm b USING (weather_time)
WHERE $km <= 200
QUALIFY choice <= 3
