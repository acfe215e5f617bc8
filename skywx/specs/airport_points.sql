-- Track points with their nearest airport and whether they are at it.
SELECT * EXCLUDE (nearest), nearest.airport_id, nearest.ciudad AS airport_city,
       distance_km <= 5 AND coalesce(alt_baro < 2000, true) AS at_airport
FROM $track_points JOIN (
    SELECT position_id, arg_min(b, ($km, -airport_id)) AS nearest, min($km) AS distance_km
    FROM aircraft_positions a, airports b
    GROUP BY position_id
) USING (position_id)
