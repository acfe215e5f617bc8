WITH points AS $radar_tracks,
low AS (
    SELECT *, place - row_number() OVER (PARTITION BY airport_id, track_id ORDER BY place) AS run
    FROM points WHERE height_ft < 1000
),
lowest AS (
    SELECT *, min(place) OVER dip AS first_place, max(place) OVER dip AS last_place
    FROM low
    WINDOW dip AS (PARTITION BY airport_id, track_id, run)
    QUALIFY row_number() OVER (dip ORDER BY height_ft, place) = 1
),
attempts AS (
    SELECT a.airport_id, a.track_id, a.point_time AS low_time, a.height_ft AS low_ft,
           row_number() OVER (PARTITION BY a.airport_id, a.track_id ORDER BY a.place)::INT AS attempt,
           (
               SELECT min(g.point_time) FROM points g
               WHERE g.airport_id = a.airport_id AND g.track_id = a.track_id
                   AND g.place > a.last_place AND g.height_ft = 0
           ) AS landed_at
    FROM lowest a JOIN airports b ON a.airport_id = b.airport_id
    WHERE first_place > 1 AND last_place < track_points AND height_ft <= 500 AND $km <= 5
)
SELECT a.airport_id, track_id, attempt, low_time, low_ft, (epoch(landed_at) - epoch(low_time))::BIGINT AS extra_s,
       direction_deg, velocidad_viento
FROM attempts a
LEFT JOIN airport_winds w ON w.airport_id = a.airport_id AND epoch(low_time) - epoch(wind_time) BETWEEN 0 AND 3600
QUALIFY row_number() OVER (PARTITION BY a.airport_id, track_id, attempt ORDER BY wind_time DESC, wind_id DESC) = 1
