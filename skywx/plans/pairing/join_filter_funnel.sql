WITH cities AS (
    SELECT ciudad, count(position_id) AS positions, count(reading_id) AS readings
    FROM (SELECT * FROM aircraft_positions UNION ALL BY NAME SELECT * FROM weather_readings)
    WHERE ciudad IS NOT NULL
    GROUP BY ciudad
),
limits AS (
    SELECT ciudad, count(*) FILTER ($delta_t <= 60) AS flight_limit,
           count(*) FILTER ($delta_t >= -1800) AS weather_limit,
           count(*) FILTER ($delta_t BETWEEN -1800 AND 60) AS band
    FROM aircraft_positions JOIN weather_readings USING (ciudad)
    GROUP BY ciudad
)
SELECT ciudad, positions, readings, positions * readings AS city_pairs,
       coalesce(flight_limit, 0) AS flight_limit_pairs, coalesce(weather_limit, 0) AS weather_limit_pairs,
       coalesce(band, 0) AS band_pairs
FROM cities LEFT JOIN limits USING (ciudad)
