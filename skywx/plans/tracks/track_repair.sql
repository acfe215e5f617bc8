WITH numbered AS (
    SELECT *, epoch(aviation_time) AS s,
           row_number() OVER (PARTITION BY call_sign, aviation_time ORDER BY position_id) AS copy
    FROM (SELECT position_id, $call_sign AS call_sign, aviation_time, lat, lon FROM aircraft_positions)
),
fixes AS (
    SELECT *, row_number() OVER (PARTITION BY call_sign ORDER BY s) AS place
    FROM numbered
    WHERE call_sign IS NOT NULL AND s IS NOT NULL AND copy = 1
        AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
),
strays AS (
    SELECT a.position_id
    FROM fixes a JOIN fixes b ON a.call_sign = b.call_sign AND abs(a.place - b.place) = 1
    WHERE abs(a.s - b.s) <= 600 AND $km * 3600 / abs(a.s - b.s) > 1300
    GROUP BY a.position_id HAVING count(*) = 2
),
kept AS (SELECT * FROM fixes WHERE position_id NOT IN (SELECT position_id FROM strays)),
bridges AS (
    SELECT p.position_id, (p.s - a.s) / (b.s - a.s) AS share, a.lat + share * (b.lat - a.lat) AS new_lat,
           (a.lon + share * (b.lon - a.lon - 360 * ceil((b.lon - a.lon - 180) / 360)) + 540) % 360 - 180 AS new_lon
    FROM numbered p
    JOIN kept a ON a.call_sign = p.call_sign AND p.s - a.s BETWEEN 1 AND 300
    JOIN kept b ON b.call_sign = p.call_sign AND b.s - p.s BETWEEN 1 AND 300
    WHERE p.copy = 1
    QUALIFY row_number() OVER (PARTITION BY p.position_id ORDER BY b.s - a.s) = 1
)
SELECT position_id, p.call_sign, p.aviation_time,
       CASE WHEN p.call_sign IS NULL OR p.s IS NULL THEN 'unusable' WHEN p.copy > 1 THEN 'repeat'
            WHEN k.s IS NOT NULL THEN 'kept' WHEN share IS NOT NULL THEN 'repaired' ELSE 'lost' END AS outcome,
       coalesce(k.lat, new_lat) AS lat, coalesce(k.lon, new_lon) AS lon
FROM numbered p LEFT JOIN kept k USING (position_id) LEFT JOIN bridges USING (position_id)
