-- Track points with the motion since the leg's previous one.
WITH points AS $track_points
SELECT b.*, $km AS step_km, $bearing AS course, b.alt_baro - a.alt_baro AS climb_ft
FROM points b LEFT JOIN points a ON a.call_sign = b.call_sign AND a.start_time = b.start_time AND a.place = b.place - 1
