WITH ends AS (
    SELECT * FROM $airport_points
    QUALIFY count(alt_baro) OVER (PARTITION BY call_sign, start_time) > 0
        AND leg_positions >= 3 AND place IN (1, leg_positions) AND at_airport
)
SELECT call_sign, aviation_time AS movement_time, CASE WHEN place = 1 THEN 'departure' ELSE 'arrival' END AS movement,
       airport_id, CASE WHEN $delta_t <= 1800 THEN velocidad_viento END AS velocidad_viento
FROM ends ASOF LEFT JOIN $current_readings r ON airport_city = r.ciudad AND aviation_time >= weather_time
