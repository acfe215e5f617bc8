WITH ranked AS (
    SELECT position_id, min({'km': $km, 'preference': -airport_id, 'id': airport_id, 'city': b.ciudad}, 2) AS best
    FROM aircraft_positions a, airports b
    WHERE abs(a.lat) <= 90 AND abs(a.lon) <= 180
    GROUP BY position_id
)
SELECT position_id, best[1].id AS airport_id, best[1].city AS airport_city, best[1].km AS distance_km,
       best[2].id AS second_airport_id, best[2].km AS second_distance_km
FROM aircraft_positions LEFT JOIN ranked USING (position_id)
