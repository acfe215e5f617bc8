SELECT $flight_date AS flight_date, floor(lat * 4)::INT AS cell_y, floor(lon * 4)::INT AS cell_x,
       CASE WHEN alt_baro IS NULL THEN 'none' WHEN alt_baro < 10000 THEN 'low'
            WHEN alt_baro < 25000 THEN 'middle' ELSE 'high' END AS height_band,
       count(*) AS positions, count(DISTINCT $call_sign) AS flights, avg(alt_baro) AS mean_alt
FROM aircraft_positions
WHERE aviation_time IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY ALL
