WITH tagged AS (
    SELECT line_id, ac_index, flight, aviation_time, arg_min(b, ($km, -airport_id)) AS airport, min($km) AS distance_km
    FROM $reports a, airports b
    WHERE abs(a.lat) <= 90 AND abs(a.lon) <= 180
    GROUP BY ALL
)
SELECT line_id, ac_index, flight, airport.airport_id, ciudad, distance_km, aviation_time, weather_time,
       temperatura, velocidad_viento, $delta_t AS deltaT
FROM tagged JOIN $answers ON good AND ciudad = airport.ciudad AND $delta_t BETWEEN -1800 AND 60
