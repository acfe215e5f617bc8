WITH points AS (SELECT *, epoch(end_time) - epoch(start_time) AS duration_s FROM $airport_points WHERE at_airport)
SELECT a.airport_id AS origin_id, b.airport_id AS destination_id, count(*) AS legs,
       count(DISTINCT call_sign) AS call_signs, min(a.duration_s)::BIGINT AS min_duration_s,
       median(a.duration_s) AS median_duration_s
FROM points a JOIN points b USING (call_sign, start_time)
WHERE a.place = 1 AND b.place = b.leg_positions AND a.airport_id <> b.airport_id
GROUP BY ALL
