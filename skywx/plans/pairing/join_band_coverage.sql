SELECT p.ciudad, least_s, greatest_s, count(DISTINCT position_id) AS positions,
       count(DISTINCT position_id) FILTER (reading_id IS NOT NULL) AS "matched", count(reading_id) AS pairs,
       "matched" / positions AS matched_share
FROM aircraft_positions p
JOIN (VALUES (-1800, 60), (-60, 1800), (0, 899), (-450, 449)) AS bands(least_s, greatest_s) ON true
LEFT JOIN weather_readings r
    ON p.ciudad = r.ciudad
    AND epoch(weather_time) BETWEEN epoch(aviation_time) - greatest_s AND epoch(aviation_time) - least_s
WHERE p.ciudad IS NOT NULL AND aviation_time IS NOT NULL
GROUP BY p.ciudad, least_s, greatest_s
