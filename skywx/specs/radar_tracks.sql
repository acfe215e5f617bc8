-- One usable radar point per track and second, with its place in the track.
SELECT *, row_number() OVER (PARTITION BY airport_id, track_id ORDER BY point_time) AS place,
       count(*) OVER (PARTITION BY airport_id, track_id) AS track_points
FROM (
    SELECT * FROM radar_points
    WHERE point_time IS NOT NULL AND height_ft IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY airport_id, track_id, point_time ORDER BY point_id) = 1
)
