WITH pairs AS $pairs
SELECT feed, source_id, ciudad, event_time,
       CASE WHEN ciudad IS NULL THEN 'no_city' WHEN event_time IS NULL THEN 'no_time'
            WHEN city_is_known THEN 'outside_band' ELSE 'unknown_city' END AS reason
FROM (
    SELECT 'flights' AS feed, position_id AS source_id, ciudad, aviation_time AS event_time,
           ciudad IN (SELECT ciudad FROM weather_readings) AS city_is_known
    FROM aircraft_positions ANTI JOIN pairs USING (position_id)
    UNION ALL
    SELECT 'weather', reading_id, ciudad, weather_time, ciudad IN (SELECT ciudad FROM aircraft_positions)
    FROM weather_readings ANTI JOIN pairs USING (reading_id)
)
