WITH legs AS (
    SELECT call_sign, start_time, end_time, count(*) AS positions, arg_min(s, place) AS a, arg_max(s, place) AS b,
           coalesce(sum(step_km), 0) AS path_km, max(alt_baro) AS max_alt
    FROM $steps s
    GROUP BY ALL
)
SELECT call_sign, start_time, end_time, positions, a.ciudad AS first_city, b.ciudad AS last_city, path_km,
       $km AS direct_km, max_alt
FROM legs
