WITH in_zone AS (
    SELECT airport_id, call_sign, aviation_time, alt_baro, $km AS km,
           coalesce(epoch(aviation_time) - epoch(lag(aviation_time) OVER in_order) > 600, true) AS enters
    FROM $track_points a JOIN airports b ON $km <= 15
    WINDOW in_order AS (PARTITION BY airport_id, call_sign ORDER BY aviation_time)
)
SELECT airport_id, call_sign, min(aviation_time) AS entered_at, max(aviation_time) AS left_at, count(*) AS positions,
       min(km) AS closest_km, min(alt_baro) AS lowest_alt
FROM (SELECT *, sum(enters::INT) OVER (PARTITION BY airport_id, call_sign ORDER BY aviation_time) AS visit FROM in_zone)
GROUP BY airport_id, call_sign, visit
