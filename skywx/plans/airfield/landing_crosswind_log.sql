WITH points AS $radar_tracks,
airborne AS (
    SELECT *, row_number() OVER (PARTITION BY airport_id, track_id ORDER BY place DESC) AS from_end
    FROM points WHERE height_ft > 0
),
landings AS (
    SELECT airport_id, track_id, down.point_time AS landed_at,
           CASE WHEN a.lat <> b.lat OR a.lon <> b.lon THEN $bearing END AS course
    FROM airborne a JOIN airborne b USING (airport_id, track_id)
    JOIN points down USING (airport_id, track_id) JOIN points final USING (airport_id, track_id)
    WHERE a.from_end = 2 AND b.from_end = 1 AND down.place = b.place + 1
        AND final.place = final.track_points AND final.height_ft = 0
),
on_runway AS (
    SELECT l.*, runway_id, heading_deg
    FROM landings l
    LEFT JOIN runways r ON r.airport_id = l.airport_id AND 180 - abs(180 - abs(course - heading_deg % 360)) <= 20
    QUALIFY row_number() OVER (
        PARTITION BY l.airport_id, track_id ORDER BY abs(180 - abs(course - heading_deg % 360)) DESC, runway_id
    ) = 1
)
SELECT l.airport_id, track_id, landed_at, runway_id, wind_id,
       velocidad_viento * cos(radians(direction_deg - heading_deg)) AS headwind,
       velocidad_viento * abs(sin(radians(direction_deg - heading_deg))) AS crosswind
FROM on_runway l
LEFT JOIN airport_winds w ON w.airport_id = l.airport_id AND epoch(landed_at) - epoch(wind_time) BETWEEN 0 AND 3600
QUALIFY row_number() OVER (PARTITION BY l.airport_id, track_id ORDER BY wind_time DESC, wind_id DESC) = 1
