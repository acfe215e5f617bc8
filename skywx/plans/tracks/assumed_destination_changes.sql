SELECT position_id, call_sign, aviation_time,
       lag(airport_city) OVER (PARTITION BY call_sign, start_time ORDER BY place) AS from_city,
       airport_city AS to_city, distance_km
FROM $airport_points
QUALIFY from_city <> to_city
